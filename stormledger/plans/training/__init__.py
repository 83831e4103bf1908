"""Training and evaluation of the repair and loss models."""
