"""DataFrame transformations for cleaning, feature engineering, forecasting and scoring."""
