-- Statistics of every feature over the usable examples.
WITH examples AS (
    SELECT
        *,
        coalesce(
            isfinite(overall) AND len(features) = 12 AND len(list_filter(features, lambda x: isfinite(x))) = 12,
            false
        ) AS usable
    FROM (SELECT 'train' AS dataset, * FROM rating_train UNION ALL SELECT 'test', * FROM rating_test)
),
elements AS (
    SELECT
        dataset,
        feature_index,
        usable,
        CASE WHEN usable THEN features[feature_index + 1] END AS x,
        CASE WHEN usable THEN overall END AS y
    FROM (SELECT dataset, unnest(range(12))::INTEGER AS feature_index FROM unnest(['train', 'test']) AS _ (dataset))
    LEFT JOIN examples USING (dataset)
)
SELECT
    dataset,
    feature_index,
    count(*) FILTER (usable) AS usable_rows,
    count(*) FILTER (NOT usable) AS ignored_rows,
    avg(x) AS mean_value,
    var_samp(x) AS variance_value,
    min(x) AS min_value,
    max(x) AS max_value,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS label_correlation
FROM elements
GROUP BY dataset, feature_index
