"""Coldlane: a Spark data warehouse for produce shippers' sales, contract pricing and freight."""

from coldlane.plans.phases import Phase
from coldlane.plans.run import RunFailed, WarehouseRun
from coldlane.session import build_session
from coldlane.sources.raw_layer import CsvExports, MasterFiles
from coldlane.sources.store import TableStore
from coldlane.warehouse.model import Warehouse
from coldlane.warehouse.policy import Policy

__all__ = [
    "CsvExports",
    "MasterFiles",
    "Phase",
    "Policy",
    "RunFailed",
    "TableStore",
    "Warehouse",
    "WarehouseRun",
    "build_session",
]
