"""Session, user and product models trained on silver events."""
