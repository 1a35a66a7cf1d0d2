"""Config-driven tagging of any table of positions with areas from any vertex tables."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from areajoin.dataset import Dataset, Source
from areajoin.functions.keys import KeyType, key_or_default
from areajoin.operators.catalog import assemble_rings, bounding_circles
from areajoin.operators.containment import AreaIndex
from areajoin.operators.locate import Locator
from areajoin.operators.nearest import CircleLocator
from areajoin.operators.positions import with_position
from areajoin.plans.expressions import column
from areajoin.plans.partitions import ensure_parallelism
from areajoin.sources.tables import TableSource, TableStore
from areajoin.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TagSpec:
    """An output ``column`` holding the ``key`` of the containing or nearest area in the ``vertices`` table.

    The key is cast to ``key_type`` after the area is selected. Unmatched rows get 0 or an empty string.
    """

    column: str
    vertices: str
    key: str
    rule: Literal["containing", "nearest"]
    key_type: KeyType
    longitude: str = "lng"
    latitude: str = "lat"
    order: str = "sort_id"

    def __post_init__(self):
        if self.rule not in ("containing", "nearest") or self.key_type not in (
            "int",
            "string",
        ):
            raise ValueError(
                f"{self.column}: rule must be containing or nearest, and key_type int or string"
            )

    def locator(self, source: TableSource) -> Locator:
        rings = assemble_rings(
            source.read(self.vertices),
            self.key,
            self.longitude,
            self.latitude,
            self.order,
        )
        rings = rings.toDF("key", "ring")
        return (
            AreaIndex(rings, "key")
            if self.rule == "containing"
            else CircleLocator(bounding_circles(rings), "key")
        )


@dataclass(frozen=True)
class Tagging:
    """Configuration for a tagging job. ``columns`` selects the input columns to pass through (default: all)."""

    input: str
    longitude: str
    latitude: str
    output: str
    tags: Sequence[TagSpec]
    columns: Sequence[str] | None = None

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse a JSON object with this class's fields, where each ``tags`` entry describes a :class:`TagSpec`."""
        fields = json.loads(text)
        return cls(
            **fields | {"tags": [TagSpec(**tag) for tag in fields.get("tags", [])]}
        )

    def run(self, source: TableSource, target: TableStore) -> DataFrame:
        """Overwrite the output table with every input row and its tags.

        A tag with the same name as an input column replaces it. All tags are computed from the original coordinates.
        """
        input_df = source.read(self.input, merge_schema=True)
        passthrough_columns = list(self.columns or input_df.columns)
        # Pack the input columns into a struct to avoid name collisions with intermediate columns.
        packed = input_df.select(
            struct(*map(column, passthrough_columns)),
            column(self.longitude),
            column(self.latitude),
        )
        tagged = with_position(
            ensure_parallelism(packed.toDF("row", "lng", "lat")), "lng", "lat"
        )
        output_columns = {
            name.lower(): col("row")[name].alias(name) for name in passthrough_columns
        }

        get_locator = cache(lambda tag: tag.locator(source))
        for index, tag in enumerate(self.tags):
            tagged = get_locator(replace(tag, column="", key_type="string")).assign(
                tagged, f"tag_{index}"
            )
            output_columns[tag.column.lower()] = key_or_default(
                col(f"tag_{index}"), tag.key_type
            ).alias(tag.column)
        return target.overwrite(self.output, tagged.select(*output_columns.values()))


WORKPLACE_AREAS = Tagging(
    input="device_work",
    longitude="work_longitude",
    latitude="work_latitude",
    output="device_work_areas",
    columns=("mac", "work_longitude", "work_latitude", "device_type"),
    tags=(
        TagSpec(
            "containing_plate", "plate_coordinates", "plate_id", "containing", "string"
        ),
        TagSpec("nearest_plate", "plate_coordinates", "plate_id", "nearest", "string"),
        TagSpec(
            "containing_cycle_code",
            "cycle_coordinates",
            "cycle_name",
            "containing",
            "int",
        ),
        TagSpec(
            "nearest_cycle_code", "cycle_coordinates", "cycle_name", "nearest", "int"
        ),
    ),
)


def configured_table_locate(
    spark: SparkSession, source: Source, config: Tagging = WORKPLACE_AREAS
) -> DataFrame:
    """Run a tagging job and return its output. By default, tag each workplace with its containing and nearest areas."""
    return config.run(Dataset(spark, source).source, Warehouse.create(spark))
