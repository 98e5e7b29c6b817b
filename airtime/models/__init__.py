"""Models for unmeasured or unlabelled values. Estimates are never mixed into measured tables."""
