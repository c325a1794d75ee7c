"""Record linkage: resolve a name, address, city and country to a single master site.

Exact matching is tried first, with a fallback to the most similar site in the record's city.
The result depends only on the record's *match key*, made of those four normalized fields, so it
is computed once per distinct key. A site that holds a third of all records is searched for once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, xxhash64

from sitelink.concurrency import run_concurrently
from sitelink.functions.similarity import round_score, min_similarity_score
from sitelink.functions.text import fold_case, normalize_text
from sitelink.operators.relational import (
    first_per_group,
    repartition_if_small,
    union_all,
)
from sitelink.operators.runs import (
    RUN_MASK_COLUMN,
    select_best_by_run,
    restrict_to_runs,
    aggregate_by_run,
    explode_runs,
)
from sitelink.operators.similarity.join import (
    build_blocking_key,
    assign_blocks,
    similarity_join,
    similarity_semi_join,
)
from sitelink.records import AUDIT, DOCUMENT, SiteColumns, RecordKind
from sitelink.sources.scratch import materialize

# The lower of the name and address scores must reach this threshold for a fuzzy match.
DEFAULT_MATCH_THRESHOLD = 0.3

# The published values of ``match_method``.
EXACT = "exact_name"
FUZZY = "fuzzy_combined"
FUZZY_WITHOUT_CITY = "fuzzy_no_city_confirmation"
NO_MATCH = "no match found"
MATCH_METHODS = (EXACT, FUZZY, FUZZY_WITHOUT_CITY, NO_MATCH)

MATCH_KEYS = ["name_key", "address_key", "city_key", "country_key"]
MATCH_KEY_DIGEST_COLUMNS = ["_spelling_high", "_spelling_low"]
EXACT_KEYS = ["name_key", "address_key"]
COMPARED_FIELDS = ["address_key", "name_key"]
SCORE_COLUMNS = ["name_score", "address_score"]
SCORE_ALIASES = ["name_key_score AS name_score", "address_key_score AS address_score"]
MASTER_SITE_FIELDS = SiteColumns("site_name", "address", "city", "country")

SITE_COLUMNS = [
    "site_id",
    "site_name",
    "site_address",
    "site_city",
    "site_country",
    "site_status",
]
MATCH_COLUMNS = ["match_method", *SCORE_COLUMNS]


def with_match_keys(df: DataFrame, site_columns: SiteColumns) -> DataFrame:
    """Add the four match key columns, reusing the normalized columns of a staged table."""

    def get_normalized(column: str) -> Column:
        normalized_column = f"{column}_normalized"
        return (
            expr(normalized_column)
            if normalized_column in df.columns
            else normalize_text(column)
        )

    keys = (
        get_normalized(site_columns.name),
        get_normalized(site_columns.address),
        fold_case(site_columns.city),
        fold_case(site_columns.country),
    )
    return df.withColumns(dict(zip(MATCH_KEYS, keys, strict=True)))


def prepare_for_linkage(staged: DataFrame, kind: RecordKind) -> DataFrame:
    """Add match keys to staged records and rename their site columns to avoid collisions with the master's."""
    rename_map = dict(zip(kind.staged_place, kind.own_place, strict=True))
    return with_match_keys(staged, kind.staged_place).withColumnsRenamed(rename_map)


def with_match_key_digest(df: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the match key as a join key, to avoid shuffling its four string columns."""
    hash_inputs = [*MATCH_KEYS, *map(isnull, MATCH_KEYS)]
    return df.withColumns(
        {name: xxhash64(lit(name), *hash_inputs) for name in MATCH_KEY_DIGEST_COLUMNS}
    )


def get_distinct_match_keys(*records: DataFrame) -> DataFrame:
    return union_all(df.select(*MATCH_KEYS) for df in records).distinct()


def count_by_match_key(records: DataFrame) -> DataFrame:
    """Compute ``document_count`` and ``audit_count`` per match key from records with a ``source`` column."""
    return records.groupBy(*MATCH_KEYS).agg(
        expr(f"count_if(source = '{DOCUMENT.label}') AS document_count"),
        expr(f"count_if(source = '{AUDIT.label}') AS audit_count"),
    )


def candidate_sort_order() -> list[Column | str]:
    """Return the sort order for a match key's candidates: minimum score descending, then site id ascending."""
    return [min_similarity_score(*SCORE_COLUMNS).desc_nulls_last(), "site_id"]


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Return the top-ranked candidate for each match key."""
    return first_per_group(candidates, MATCH_KEYS, candidate_sort_order())


def match_method(is_exact: str) -> Column:
    """Classify how ``site_id`` was matched. A fuzzy match without a city comes from a country-wide search."""
    return expr(f"""
        CASE WHEN site_id IS NULL THEN '{NO_MATCH}'
             WHEN {is_exact} THEN '{EXACT}'
             WHEN city_key IS NULL THEN '{FUZZY_WITHOUT_CITY}'
             ELSE '{FUZZY}' END
    """)


def search_blocking_key() -> Column:
    """Return the blocking key to search: the city, falling back to the country, or null without a country."""
    return coalesce(*site_blocking_keys())


def site_blocking_keys() -> list[Column]:
    """Return a site's city-level and country-level blocking keys."""
    return [
        build_blocking_key("country_key", "city_key"),
        build_blocking_key("country_key"),
    ]


def exact_match(match_keys: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the ``site_id`` with the same name and address, ignoring city and country. Null keys never match."""
    return match_keys.join(sites.select(*EXACT_KEYS, "site_id"), EXACT_KEYS, "left")


def exclude_exact_matches(match_keys: DataFrame, sites: DataFrame) -> DataFrame:
    return match_keys.join(sites.select(*EXACT_KEYS), EXACT_KEYS, "anti")


class Linker:
    """Links records to a site master, computing the master's match keys once and reusing them."""

    def __init__(self, master: DataFrame, threshold: float = DEFAULT_MATCH_THRESHOLD):
        self._master = master
        self._index: DataFrame | None = None
        self.threshold = threshold

    def build_index(self) -> None:
        """Materialize the master with its match keys, if not done yet. Streams call this before the first batch."""
        if self._index is None:
            self._index = materialize(
                with_match_keys(repartition_if_small(self._master), MASTER_SITE_FIELDS),
                "site-index",
            )

    @property
    def sites(self) -> DataFrame:
        """The master with its match keys."""
        self.build_index()
        return self._index

    @cached_property
    def site_count(self) -> int:
        return self.sites.count()

    @property
    def master(self) -> DataFrame:
        """The master, read from the materialized index to avoid recomputing it."""
        return self.sites.select(*self._master.columns)

    def searchable_sites(self) -> DataFrame:
        """Return the sites pruned to the columns a similarity join needs: id, match keys and any run mask."""
        return self.sites.drop(
            *(
                name
                for name in self._master.columns
                if name not in ("site_id", RUN_MASK_COLUMN)
            )
        )

    def candidates(self, match_keys: DataFrame, best_only: bool = False) -> DataFrame:
        """Pair each materialized match key with every ``site_id`` in its block that reaches the threshold.

        Scores are unrounded. With ``best_only``, candidates that cannot rank first may be pruned.
        """
        pairs = similarity_join(
            *self._blocked(match_keys), COMPARED_FIELDS, self.threshold, best_only
        )
        return pairs.selectExpr("probe.*", "target.site_id", *SCORE_ALIASES)

    def resembling(self, match_keys: DataFrame, field: str) -> DataFrame:
        """Return the materialized match keys that reach the threshold on ``field`` for any site in their block."""
        return similarity_semi_join(*self._blocked(match_keys), [field], self.threshold)

    def _blocked(self, match_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        sites = assign_blocks(self.searchable_sites(), *site_blocking_keys()).drop(
            "city_key", "country_key"
        )
        return assign_blocks(match_keys, search_blocking_key()), sites

    def prepare(self, df: DataFrame) -> DataFrame:
        """Materialize rows that a search will read several times, building the site index concurrently."""
        materialized, _ = run_concurrently(
            df.sparkSession, lambda: materialize(df, "to-link"), self.build_index
        )
        return materialized

    def decide(self, match_keys: DataFrame) -> DataFrame:
        """Return every match key with its ``site_id``, ``match_method`` and unrounded scores (null if unmatched).

        ``match_keys`` has one row per match key. Its other columns, such as counts, are preserved.
        """
        exact = materialize(
            first_per_group(
                exact_match(match_keys, self.sites), MATCH_KEYS, ["site_id"]
            ),
            "exact",
        )
        unmatched_keys = unmatched(exact).drop("site_id")
        # Unmatched keys are included with null scores, so they rank first only if no site is similar.
        fuzzy = select_best_candidates(
            union_all([unmatched_keys, self.candidates(unmatched_keys, best_only=True)])
        )
        return _union_with_match_method(filter_matched(exact), fuzzy)

    def decide_by_run(self, match_keys: DataFrame, n_runs: int) -> DataFrame:
        """Compute the :meth:`decide` matches for every run in a single search.

        Both the master and the match keys need a run mask. A match key has no row for runs where it is unmatched.
        """
        site_ids_by_run = self.sites.groupBy(*EXACT_KEYS).agg(
            aggregate_by_run(col("site_id"), n_runs).alias("site_id")
        )
        exact = materialize(
            explode_runs(exact_match(match_keys, site_ids_by_run), "site_id", n_runs),
            "exact",
        )
        unmatched_keys = unmatched(exact).drop("site_id")
        pairs = similarity_join(
            *self._blocked(unmatched_keys),
            COMPARED_FIELDS,
            self.threshold,
            best_only=True,
        )
        candidates = pairs.selectExpr(
            "probe.*",
            "target.site_id",
            f"target.{RUN_MASK_COLUMN} AS _site_runs",
            *SCORE_ALIASES,
        )
        candidates = restrict_to_runs(candidates, col("_site_runs")).drop("_site_runs")
        fuzzy = select_best_by_run(
            candidates,
            MATCH_KEYS,
            [-min_similarity_score(*SCORE_COLUMNS), "site_id"],
            n_runs,
        )
        return _union_with_match_method(filter_matched(exact), fuzzy)

    def links(self, *records: DataFrame) -> DataFrame:
        """Return the digest, site details and published scores for each distinct match key that matches a site."""
        return self.links_of(get_distinct_match_keys(*records))

    def links_of(self, match_keys: DataFrame) -> DataFrame:
        """Compute :meth:`links` from one row per match key, preserving any other columns."""
        matches = _key_by_digest(self.decide(match_keys))
        site_details = self.sites.selectExpr(
            "site_id",
            "site_name",
            *(
                f"{name} AS site_{name}"
                for name in ("address", "city", "country", "status")
            ),
        )
        scores = {name: round_score(name) for name in SCORE_COLUMNS}
        return materialize(
            matches.join(site_details, "site_id").withColumns(scores), "links"
        )

    def link_records(self, records: DataFrame) -> DataFrame:
        """Add the site and match columns to every row of a DataFrame that has match key columns."""
        return join_links_to_records(records, self.links(records))

    def match_tables(
        self, staged: Mapping[RecordKind, DataFrame], extra_columns: Sequence[str] = ()
    ) -> dict[RecordKind, DataFrame]:
        """Build match tables with one row per staged record, matched or not, with ``extra_columns`` appended.

        All record kinds share one search, since audits and documents often have the same match keys.
        """
        records = {kind: prepare_for_linkage(df, kind) for kind, df in staged.items()}
        links = self.links(*records.values())
        return {
            kind: join_links_to_records(df, links).select(
                *get_match_columns(kind), *extra_columns
            )
            for kind, df in records.items()
        }

    def match_table(
        self, staged: DataFrame, kind: RecordKind, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        return self.match_tables({kind: staged}, extra_columns)[kind]


def _union_with_match_method(exact: DataFrame, fuzzy: DataFrame) -> DataFrame:
    scored_exact = exact.selectExpr(
        "*", "true AS _exact", *(f"1D AS {score}" for score in SCORE_COLUMNS)
    )
    return (
        union_all([scored_exact, fuzzy])
        .withColumn("match_method", match_method("_exact"))
        .drop("_exact")
    )


def join_links_to_records(records: DataFrame, links: DataFrame) -> DataFrame:
    """Left join records to links on the match key digest, keeping unmatched records.

    ``links`` has one row per key, so adaptive query execution can split a skewed key's records.
    """
    joined = with_match_key_digest(records).join(
        _key_by_digest(links), MATCH_KEY_DIGEST_COLUMNS, "left"
    )
    return joined.drop(*MATCH_KEY_DIGEST_COLUMNS).fillna({"match_method": NO_MATCH})


def _key_by_digest(links: DataFrame) -> DataFrame:
    return (
        links
        if set(MATCH_KEY_DIGEST_COLUMNS) <= set(links.columns)
        else with_match_key_digest(links).drop(*MATCH_KEYS)
    )


def get_match_columns(kind: RecordKind) -> list[str]:
    return [*kind.facts, *kind.own_place, *SITE_COLUMNS, *MATCH_COLUMNS]


def filter_matched(matches: DataFrame) -> DataFrame:
    return matches.filter("site_id IS NOT NULL")


def unmatched(matches: DataFrame) -> DataFrame:
    return matches.filter("site_id IS NULL")
