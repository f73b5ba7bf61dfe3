"""DuckDB statement of the saved-bundle choice per model kind."""

GET_OR_TRAIN_SQL = """
WITH p AS (
  SELECT *, CAST(params AS JSON) AS j FROM saved_models
), usable AS (
  SELECT * FROM p
  WHERE features = ['pm25', 'pm10', 'so2', 'no2', 'co', 'o3', 'year', 'month']
    AND coalesce(artifact_bytes, 0) > 0
    AND ((model_kind = 'forest'
          AND list_sort(json_keys(j)) = ['max_depth', 'min_rows_per_leaf', 'min_rows_to_split', 'seed', 'trees']
          AND CAST(j->>'trees' AS DOUBLE) = 100 AND CAST(j->>'max_depth' AS DOUBLE) = 10
          AND CAST(j->>'min_rows_to_split' AS DOUBLE) = 5
          AND CAST(j->>'min_rows_per_leaf' AS DOUBLE) = 2 AND CAST(j->>'seed' AS DOUBLE) = 42)
      OR (model_kind = 'network'
          AND list_sort(json_keys(j)) = ['batch', 'dropout', 'epochs', 'layers', 'patience', 'validation_share']
          AND CAST(j->'layers' AS DOUBLE[]) = [64.0, 32.0, 16.0, 1.0]
          AND CAST(j->>'dropout' AS DOUBLE) = 0.3 AND CAST(j->>'batch' AS DOUBLE) = 8
          AND CAST(j->>'epochs' AS DOUBLE) = 100 AND CAST(j->>'validation_share' AS DOUBLE) = 0.15
          AND CAST(j->>'patience' AS DOUBLE) = 20))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_kind ORDER BY saved_at DESC, model_id DESC) AS rn
  FROM usable
), kinds(model_kind, k) AS (VALUES ('forest', 1), ('network', 2))
SELECT k.model_kind, CASE WHEN r.model_id IS NULL THEN 'train' ELSE 'load' END AS action,
       r.model_id, r.r2, r.rmse
FROM kinds k LEFT JOIN ranked r ON r.model_kind = k.model_kind AND r.rn = 1
ORDER BY k.k
"""
