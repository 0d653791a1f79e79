"""Inputs and outputs: raw drop tables, partner CSV lines, the storage listing,
and stamped layer snapshots."""
