"""Warehouse build orchestration: phase definitions, the runner and the run log."""
