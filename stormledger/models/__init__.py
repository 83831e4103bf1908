"""MLlib-based models. Training and inference are separate, so a fitted model can be saved and applied to new data."""
