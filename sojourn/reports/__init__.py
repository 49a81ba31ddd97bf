"""Dashboard metrics computed from the stored tables.

The value of a key is the sum of all its stored rows. Reports never sum across time grains or add
the total market to individual markets.
"""
