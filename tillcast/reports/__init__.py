"""Read-only analyses of feed quality, demand and forecast accuracy."""
