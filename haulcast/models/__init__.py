"""Load price prediction: screening, cleaning, feature engineering and model fitting."""
