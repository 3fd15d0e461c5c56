-- Votes per star rating.
WITH votes AS (
    SELECT
        CASE WHEN isfinite(overall) THEN overall END AS overall,
        try_cast(regexp_extract(helpful, '^\[([0-9]{1,9}), ([0-9]{1,9})\]$', 1) AS BIGINT) AS a,
        try_cast(regexp_extract(helpful, '^\[([0-9]{1,9}), ([0-9]{1,9})\]$', 2) AS BIGINT) AS b
    FROM reviews
)
SELECT
    overall,
    count(*) AS review_rows,
    count(*) FILTER (b IS NULL) AS unread_rows,
    count(*) FILTER (b > 0) AS voted_rows,
    count(*) FILTER (a > b) AS inconsistent_rows,
    coalesce(sum(a), 0)::BIGINT AS helpful_votes,
    coalesce(sum(b), 0)::BIGINT AS total_votes,
    helpful_votes / nullif(total_votes, 0) AS helpful_share
FROM votes
GROUP BY overall
