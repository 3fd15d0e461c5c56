-- Summary statistics of the reviewer profiles.
WITH parsed AS (
    SELECT
        *,
        CASE WHEN unix_review_time BETWEEN -62135596800 AND 253402300799
            THEN year(make_timestamp(unix_review_time * 1000000))::INTEGER END AS review_year,
        try_cast(regexp_extract(helpful, '^\[([0-9]{1,9}), ([0-9]{1,9})\]$', 1) AS BIGINT) AS helpful_votes,
        try_cast(regexp_extract(helpful, '^\[([0-9]{1,9}), ([0-9]{1,9})\]$', 2) AS BIGINT) AS total_votes
    FROM reviews
),
profiles AS (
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
),
numbers AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (reviewer_id))::DOUBLE FROM profiles)
    ON COLUMNS(*) INTO NAME metric VALUE number
)
SELECT
    metric,
    count(number) AS count,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS min,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max
FROM unnest(['number_products_rated', 'avg_ratings', 'reviewing_since', 'helpful_votes', 'total_votes'])
    AS metrics (metric)
LEFT JOIN numbers USING (metric)
GROUP BY metric
