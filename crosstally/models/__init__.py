"""Statistical models. Fitted parameters stay in DataFrames and are never collected."""
