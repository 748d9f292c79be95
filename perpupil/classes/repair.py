"""Correct a student, school, course or test once and propagate the change to all of its class rows.

An entity's attributes should be functionally dependent on its key, but the denormalised copies on the class rows
can conflict. Conflict resolution restores the dependency while changing the fewest rows: each key keeps its most
frequent version.

Each row of the optional ``entity_corrections`` table then applies ``set_values`` to the ``entity`` with the given
``key`` in one district. ``key`` and ``set_values`` are string maps. If several rows set the same attribute, the
highest ``row_no`` takes precedence.

Only keys with changed attributes are propagated. They are joined to a narrow projection for each entity and
aggregated into one patch per seat, so the wide class rows are joined only once.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from perpupil.classes.entities import CORRECTABLE_ENTITIES
from perpupil.errors import InputError
from perpupil.functions.text import literal, is_in
from perpupil.operators.groups import (
    aggregate,
    derive_columns,
    collect_distinct_names,
    left_join,
    apply_overrides,
    union_by_name,
)


class EntityCorrections:
    """An eagerly validated corrections table. Only entity, key and attribute names are collected to the driver.

    Attributes:
        facts: the names of the corrected attributes, for each entity that has corrections.
    """

    def __init__(self, table: DataFrame | None = None) -> None:
        self._table = table
        self.facts: dict[str, set[str]] = {}
        if table is None:
            return
        referenced_names = table.selectExpr(
            "entity", "array_sort(map_keys(key))", "explode(map_keys(set_values))"
        )
        for entity_name, key_columns, attribute in collect_distinct_names(
            referenced_names
        ):
            entity = CORRECTABLE_ENTITIES.get(entity_name)
            if entity is None or attribute not in (*entity.facts, *entity.further):
                raise InputError(
                    f"A correction cannot set {attribute!r} of the entity {entity_name!r}."
                )
            if key_columns != sorted(entity.key):
                raise InputError(
                    f"The key of the entity {entity_name!r} is {', '.join(entity.key)}, not {key_columns}."
                )
            self.facts.setdefault(entity_name, set()).add(attribute)

    def settings(self, entity_name: str, column_types: Mapping[str, str]) -> DataFrame:
        """Return each corrected key, cast to ``column_types``, with its latest attribute values in ``settings``."""
        entity = CORRECTABLE_ENTITIES[entity_name]
        exploded = self._table.filter(f"entity = {literal(entity_name)}").selectExpr(
            "district_id",
            *(
                f"CAST(key['{column}'] AS {column_types[column]}) AS {column}"
                for column in entity.key
            ),
            "row_no",
            "explode(set_values) AS (fact, value)",
        )
        latest_values = aggregate(
            exploded,
            [*entity.full_key, "fact"],
            value="max(struct(row_no, value)).value",
        )
        return aggregate(
            latest_values,
            entity.full_key,
            settings="map_from_entries(collect_list(struct(fact, value)))",
        )

    def apply(self, entity_name: str, table: DataFrame) -> DataFrame:
        """Apply corrections to a resolved entity table. Attributes without a column go into the ``further`` map."""
        if entity_name not in self.facts:
            return table
        entity = CORRECTABLE_ENTITIES[entity_name]
        joined = table.join(
            self.settings(entity_name, dict(table.dtypes)), entity.full_key, "left"
        )
        extra_attributes_expr = (
            f"map_filter(settings, (fact, value) -> {is_in('fact', entity.further)})"
        )
        return derive_columns(
            apply_overrides(joined, "settings", entity.facts),
            further=extra_attributes_expr,
        ).drop("settings")


def resolve_entity_conflicts(seats: DataFrame, entity_name: str) -> DataFrame:
    """Return one row per non-null entity key with its most frequent attribute combination.

    Ties go to the lowest ``row_id``. ``versions`` counts the distinct combinations in the input, and ``agreed``
    holds the combination if there was only one.
    """
    entity = CORRECTABLE_ENTITIES[entity_name]
    version_counts = aggregate(
        seats.dropna(subset=list(entity.key)),
        [*entity.full_key, *entity.facts],
        seats="count(*)",
        first="min(row_id)",
    )
    mode_expr = f"min_by(struct({', '.join(entity.facts)}), struct(-seats, first))"
    return aggregate(
        version_counts, entity.full_key, version=mode_expr, versions="count(*)"
    ).selectExpr(
        *entity.full_key,
        "version.*",
        "CAST(NULL AS MAP<STRING, STRING>) AS further",
        "versions",
        "IF(versions = 1, version, NULL) AS agreed",
    )


def find_changed_keys(entity_name: str, table: DataFrame) -> DataFrame:
    """Return the keys of a resolved entity table that differ from at least one class row, with their ``settings``.

    Changes are detected regardless of how the table was edited.
    """
    entity = CORRECTABLE_ENTITIES[entity_name]
    changed = table.filter(
        f"NOT struct({', '.join(entity.facts)}) <=> agreed OR size(further) > 0"
    )
    map_args = ", ".join(
        f"'{attribute}', string({attribute})" for attribute in entity.facts
    )
    return changed.selectExpr(
        *entity.full_key,
        f"map_concat(map({map_args}), coalesce(further, map())) AS settings",
    )


def apply_entity_changes(
    seats: DataFrame, changes: Mapping[str, DataFrame], attributes: Collection[str]
) -> DataFrame:
    """Update each seat's ``attributes`` from the ``settings`` in ``changes``, one materialized table per entity.

    No rows are added or dropped. A row with a null in an entity's key keeps its original values for that entity.
    """
    entity_patches = [
        left_join(seats, changed_keys, CORRECTABLE_ENTITIES[entity_name].full_key)
        .filter("settings IS NOT NULL")
        .selectExpr("row_id", "map_entries(settings) AS settings")
        for entity_name, changed_keys in changes.items()
    ]
    patches = aggregate(
        union_by_name(*entity_patches),
        ["row_id"],
        _patch="map_from_entries(flatten(collect_list(settings)))",
    )
    return apply_overrides(
        left_join(seats, patches, ["row_id"]), "_patch", sorted(attributes)
    ).select(*seats.columns)
