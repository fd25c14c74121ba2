WITH fit AS (
    SELECT count(*) AS points, nullif(max(feature_count) - min(feature_count), 0) AS width,
        CASE WHEN width > 0 THEN regr_slope(mean_ms, feature_count) END AS slope,
        CASE WHEN width > 0 THEN regr_intercept(mean_ms, feature_count) END AS intercept,
        last(mean_ms ORDER BY feature_count, mean_ms) - first(mean_ms ORDER BY feature_count, mean_ms) AS rise
    FROM {{measured_services}}
    WHERE transform_count = 0
)
SELECT projected_features, points, slope, intercept, rise / width AS end_point_slope,
    intercept + slope * projected_features AS projected_ms
FROM (SELECT *, unnest([3, 12, 40, 100, 200]) AS projected_features FROM fit)
