"""Storage layer: table locations, writes and incremental updates."""
