-- The correlation of rating and price over all pairs of a review and a listing.
SELECT
    count(*) AS pairs,
    CASE WHEN min(overall) < max(overall) AND min(price) < max(price) THEN corr(overall, price) END AS correlation
FROM reviews
JOIN products USING (asin)
WHERE isfinite(overall) AND isfinite(price)
