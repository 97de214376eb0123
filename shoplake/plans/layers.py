"""Bronze, silver and gold built by separate processes, as a scheduler would start them.

The processes share nothing but the stored tables, which each finds by their
commit records under the warehouse root.
"""

from __future__ import annotations

import os
import shlex
import subprocess
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from ..sources.catalog import Warehouse

LAYERS = ("bronze", "silver", "gold")
#: Settings that each process takes over from the session that starts it, if set there.
PASSED_ON = ("spark.master", "spark.checkpoint.dir", "spark.driver.memory", "spark.executor.memory", "spark.executor.cores",
             "spark.executor.instances", "spark.sql.shuffle.partitions", "spark.driver.host", "spark.sql.warehouse.dir")


def layer_environment(spark: SparkSession) -> dict[str, str]:
    """Environment variables under which a new process makes a session like ``spark``."""
    set_here = {name: spark.conf.get(name, None) for name in PASSED_ON}
    options = [part for name, value in set_here.items() if value for part in ("--conf", f"{name}={value}")]
    packages = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])
    inherited = {name: value for name, value in os.environ.items() if not name.startswith("PYSPARK_GATEWAY")}
    return inherited | {"PYSPARK_SUBMIT_ARGS": f"{shlex.join(options)} pyspark-shell", "PYTHONPATH": packages}


def run_layer_apart(spark: SparkSession, layer: str, warehouse: Warehouse, source_dir: str | None = None, fmt: str = "csv") -> None:
    """Build one layer in a process of its own; raises RuntimeError with the end of its output if it fails."""
    command = [sys.executable, "-m", "shoplake", "layer", layer, "--warehouse", warehouse.root, "--env", warehouse.env,
               "--prefix", warehouse.prefix, "--format", fmt, *(["--source", source_dir] if source_dir else [])]
    ended = subprocess.run(command, env=layer_environment(spark), stdout=subprocess.PIPE, stderr=subprocess.STDOUT, text=True)
    if ended.returncode:
        raise RuntimeError(f"layer {layer} failed:\n{ended.stdout[-2000:]}")


def refresh_layers_apart(spark: SparkSession, source_dir: str, warehouse: Warehouse, fmt: str = "csv") -> None:
    """Load the extracts in ``source_dir`` into bronze, then build silver and gold, each in a new process."""
    for layer in LAYERS:
        run_layer_apart(spark, layer, warehouse, source_dir if layer == "bronze" else None, fmt)
