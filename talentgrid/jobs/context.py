"""Shared derived tables for the jobs of one input folder.

Each job function takes a session and the folder holding the input tables.
:class:`Inputs` builds what the jobs share: the derived dimensions (zone
labels, county population, canonical names) and the clean demand fact, which
sums up the raw deliveries. These are materialised once in the shared
checkpoint folder. The supply fact has a row for every delivered one, so it is
not copied: its rollups scan the columns they need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.operators.checks import materialize_table
from talentgrid.plans import demand as demand_plans
from talentgrid.plans import population as pop_plans
from talentgrid.plans import supply as supply_plans
from talentgrid.plans import zones
from talentgrid.session import fixed_folder
from talentgrid.sinks.versions import current_version, replace
from talentgrid.sinks.writers import write_key_folders
from talentgrid.sources.tables import Tables, table_path

# Materialised dimensions shared by the jobs of one session, keyed by the
# session, the dimension and the identity (path, size, modification time) of
# every input file it was built from.
_SHARED: dict[tuple, DataFrame] = {}

# Raised when the rules that make the published data sets change, so that earlier ones are replaced.
PUBLISHED_FORM = 1
LABEL_INPUTS = ("county_zones", "cities", "county_names", "state_codes")
DEMAND_INPUTS = LABEL_INPUTS + ("postings", "occupations", "county_population")
SUPPLY_INPUTS = LABEL_INPUTS + ("completions",)


def _file_signature(spark: SparkSession, root: str, names: tuple[str, ...]) -> tuple:
    """Identity of the input files: how many there are, and a digest of their paths, sizes and times.

    Spark lists them (their content is not read), so any store that it can read will do.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(root, name) for name in names]))
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


class Inputs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)

    def table(self, name: str, ordered: bool = False) -> DataFrame:
        return self.tables(name, ordered=ordered)

    def shared(self, what: str, inputs: tuple[str, ...], build) -> DataFrame:
        """``build()`` materialised once per session and unchanged input files.

        The copy is Parquet, so later reads prune columns, push filters down
        and know its size, by which Spark chooses how to join it.
        """
        key = (self.spark.sparkContext.applicationId, what, self.root, _file_signature(self.spark, self.root, inputs))
        if key not in _SHARED:
            _SHARED[key] = materialize_table(build(), what)
        return _SHARED[key]

    def published_by_key(self, what: str, inputs: tuple[str, ...], build: Callable[[], DataFrame], key: str) -> str:
        """Place of a data set with a folder for each ``key``, published anew only if the inputs have changed.

        The place is the same for every session on this storage, so a look-up
        reads what an earlier run published.
        """
        digest = hashlib.sha256(self.root.rstrip("/").encode()).hexdigest()[:16]
        place = fixed_folder(self.spark, f"published/{what}_{digest}")
        source = f"{PUBLISHED_FORM} {_file_signature(self.spark, self.root, inputs)}"
        version = current_version(self.spark, place)
        if version is None or version.source != source:
            replace(build(), place, lambda rows, folder: write_key_folders(rows, folder, key, compression="snappy"),
                    "by_key", source)
        return place

    # -- zones ---------------------------------------------------------------
    @cached_property
    def crosswalk(self) -> DataFrame:
        return zones.county_crosswalk(self.table("county_zones", ordered=True))

    @cached_property
    def crosswalk_plain(self) -> DataFrame:
        return zones.county_crosswalk_plain(self.table("county_zones"))

    def city_labels(self, crosswalk: DataFrame) -> DataFrame:
        return zones.zone_city_labels(self.table("cities", ordered=True), self.table("state_codes"),
                                      crosswalk)

    def county_labels(self, crosswalk: DataFrame, map_variant: bool = False) -> DataFrame:
        names = zones.county_display_names(self.table("county_names"), self.table("state_codes"),
                                           fallback_codes=None if map_variant else zones.CONNECTICUT_CODES)
        return zones.zone_county_labels(crosswalk, names, count_missing=map_variant)

    @cached_property
    def labels(self) -> DataFrame:
        """(county, cz, cz_label), materialised: it is read by most jobs."""
        def build():
            cw = self.crosswalk
            return zones.label_zones(cw, self.city_labels(cw), self.county_labels(cw))
        return self.shared("labels", LABEL_INPUTS, build)

    @cached_property
    def labels_map(self) -> DataFrame:
        def build():
            cw = self.crosswalk_plain
            return zones.label_zones(cw, self.city_labels(cw), self.county_labels(cw, map_variant=True))
        return self.shared("labels_map", LABEL_INPUTS, build)

    # -- population ----------------------------------------------------------
    @cached_property
    def population(self) -> DataFrame:
        return self.shared("population", ("county_population",),
                           lambda: pop_plans.county_population_clean(self.table("county_population")))

    @cached_property
    def zone_population(self) -> DataFrame:
        return pop_plans.zone_population(self.population, self.crosswalk)

    @cached_property
    def resolution(self) -> DataFrame:
        return pop_plans.zone_label_resolution(self.zone_population, self.labels)

    # -- facts ---------------------------------------------------------------
    @cached_property
    def demand(self) -> DataFrame:
        """The clean demand fact, written once per session and read by every demand rollup."""
        return self.shared("demand", DEMAND_INPUTS, lambda: demand_plans.build_demand(
            self.table("postings"), self.labels, self.table("occupations"), self.population))

    @cached_property
    def demand_table(self) -> DataFrame:
        return demand_plans.demand_table(self.demand)

    @cached_property
    def zone_year_metrics(self) -> DataFrame:
        """Zone-year metrics, materialised: small, and read by the map jobs twice."""
        return self.shared("zone_year_metrics", DEMAND_INPUTS, lambda: demand_plans.zone_year_metrics(
            self.demand, self.resolution, self.zone_population))

    @cached_property
    def completions(self) -> DataFrame:
        return self.table("completions", ordered=True)

    @cached_property
    def canonical_names(self) -> DataFrame:
        """One name per institution, materialised: sized by institutions, read by several joins."""
        return self.shared("canonical_names", ("completions",),
                           lambda: supply_plans.canonical_institution_names(self.completions))

    @cached_property
    def supply_rows(self) -> DataFrame:
        """build_supply rows plus ``ord`` and ``countycd`` for order-sensitive rollups."""
        return supply_plans.build_supply(self.completions, self.canonical_names, self.labels,
                                         keep=("ord", "countycd"))

    @cached_property
    def supply(self) -> DataFrame:
        """The clean supply fact; its rows are in no order, so none is looked up."""
        return supply_plans.build_supply(self.table("completions"), self.canonical_names, self.labels)
