-- The profile of every reviewer.
WITH parsed AS (
    SELECT
        *,
        CASE WHEN unix_review_time BETWEEN -62135596800 AND 253402300799
            THEN year(make_timestamp(unix_review_time * 1000000))::INTEGER END AS review_year,
        try_cast(regexp_extract(helpful, '^\[([0-9]{1,9}), ([0-9]{1,9})\]$', 1) AS BIGINT) AS helpful_votes,
        try_cast(regexp_extract(helpful, '^\[([0-9]{1,9}), ([0-9]{1,9})\]$', 2) AS BIGINT) AS total_votes
    FROM reviews
)
SELECT
    reviewer_id,
    count(asin) AS number_products_rated,
    avg(overall) FILTER (isfinite(overall)) AS avg_ratings,
    min(review_year) AS reviewing_since,
    coalesce(sum(helpful_votes), 0)::BIGINT AS helpful_votes,
    coalesce(sum(total_votes), 0)::BIGINT AS total_votes
FROM parsed
WHERE reviewer_id IS NOT NULL
GROUP BY reviewer_id
