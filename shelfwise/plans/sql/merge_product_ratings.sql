-- Rating features over all reviews, and what the reviews from 2018 on did to them.
SELECT
    asin,
    avg(overall) FILTER (isfinite(overall)) AS mean_rating,
    count(*) AS count_rating,
    CASE count(*) FILTER (unix_review_time < 1514764800)
        WHEN 0 THEN 'inserted'
        WHEN count(*) THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM reviews
WHERE asin IS NOT NULL
GROUP BY asin
