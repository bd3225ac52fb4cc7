"""Table jobs of the shop, one module per area."""
