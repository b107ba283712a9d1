"""Write the tables of one warehouse layer."""

from functools import partial

from coldlane.operators.concurrency import run_concurrently
from coldlane.operators.sizing import use_smaller_splits
from coldlane.plans.phases import LAYERS, Phase
from coldlane.sources.store import TableStore
from coldlane.warehouse.model import Warehouse


def store_layer(warehouse: Warehouse, store: TableStore, phase: Phase) -> None:
    """Write a layer's tables, overwriting earlier versions, and point the warehouse at them."""

    def write_table(name: str) -> None:
        store.write(name, warehouse.get(name))
        warehouse.attach(name, partial(store.read, name))

    with use_smaller_splits(store.spark):
        for stage in LAYERS[phase]:
            run_concurrently(store.spark, write_table, stage)
