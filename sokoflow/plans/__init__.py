"""Multi-step plans: distributed numbering, versioned snapshots, the order replay and the nightly batch."""
