-- Every saved model.
SELECT * FROM saved_models
