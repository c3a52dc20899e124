-- The models to score with: only the current one.
SELECT * FROM saved_models WHERE model_name = 'current'
