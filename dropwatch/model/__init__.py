"""Drop-risk model: company holdout, class weights, threshold and metrics, stacking, bundle, scoring."""
