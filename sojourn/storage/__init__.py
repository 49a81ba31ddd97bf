"""Storage layer: scratch folders, tables with safe overwrites, and the warehouse."""
