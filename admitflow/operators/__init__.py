"""DataFrame operators: profiles, checks, metrics, training and scoring."""
