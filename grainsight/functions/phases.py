"""Column expressions for food insecurity analyses, which count people in five phases of increasing severity."""

from pyspark.sql import Column
from pyspark.sql.functions import get, when

from grainsight.functions.names import ColumnOrName, column

PHASES = ("phase_1", "phase_2", "phase_3", "phase_4", "phase_5")
CRISIS_PHASES = PHASES[2:]
RANKED_PHASES = (*PHASES[1:], "phase_3plus")


def flatten_phases(phases: ColumnOrName) -> dict[str, Column]:
    """Map each phase name to its population by array index. Missing entries become null."""
    populations = column(phases)["population"]
    return {name: get(populations, index) for index, name in enumerate(PHASES)}


def classify_source(title: ColumnOrName) -> Column:
    """Return ``IPC`` if the title contains ``Acute``, null if the title is null, and ``CH`` otherwise."""
    title = column(title)
    return when(title.contains("Acute"), "IPC").when(title.isNotNull(), "CH")
