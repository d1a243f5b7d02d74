-- Per distinct request key: reuse the latest saved model of that key, else train.
WITH asked AS (
  SELECT lower({{STRIP:state}}) AS state_key, lower(coalesce({{STRIP:district}}, '')) AS district_key,
         lower({{STRIP:crop}}) AS crop_key, count(*) AS n_requests
  FROM forecast_requests GROUP BY ALL),
saved AS (
  SELECT lower({{STRIP:state}}) AS state_key, lower(coalesce({{STRIP:district}}, '')) AS district_key,
         lower({{STRIP:crop}}) AS crop_key,
         arg_max(model_id, (saved_at, model_id)) AS model_id,
         arg_max(trained_through, (saved_at, model_id)) AS trained_through
  FROM saved_models GROUP BY ALL)
SELECT a.state_key, a.district_key, a.crop_key, a.n_requests,
       CASE WHEN s.model_id IS NOT NULL THEN 'reuse' ELSE 'train' END AS action,
       s.model_id, s.trained_through,
       lower(regexp_replace(a.state_key, '[^\p{L}\p{N}]', '_', 'g')) || '_' ||
       lower(regexp_replace(a.district_key, '[^\p{L}\p{N}]', '_', 'g')) || '_' ||
       lower(regexp_replace(a.crop_key, '[^\p{L}\p{N}]', '_', 'g')) AS slug
FROM asked a LEFT JOIN saved s USING (state_key, district_key, crop_key)
