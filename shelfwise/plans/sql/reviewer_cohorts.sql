-- Activity per starting year and year of review.
WITH dated AS (
    SELECT
        *,
        CASE WHEN unix_review_time BETWEEN -62135596800 AND 253402300799
            THEN year(make_timestamp(unix_review_time * 1000000))::INTEGER END AS review_year
    FROM reviews
)
SELECT
    reviewing_since,
    review_year,
    count(DISTINCT reviewer_id) AS reviewers,
    count(*) AS review_rows,
    avg(overall) FILTER (isfinite(overall)) AS mean_rating
FROM (SELECT *, min(review_year) OVER (PARTITION BY reviewer_id) AS reviewing_since FROM dated)
WHERE reviewer_id IS NOT NULL AND review_year IS NOT NULL
GROUP BY reviewing_since, review_year
