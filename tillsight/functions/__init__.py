"""Business logic as reusable column expressions."""
