"""Clean and validate the mapping table and resolve its self-references."""

from pyspark.sql import DataFrame

from eventloom.functions.coerce import SPARK_TYPES
from eventloom.functions.sql import literal, struct
from eventloom.operators.chains import resolve_chains
from eventloom.operators.frames import (
    MAX_CONFIGURATION_ROWS,
    aggregate,
    collect_configuration,
    union_all,
)
from eventloom.plans.mapping import SPEC_KEY, Mapping
from eventloom.sources.scratch import ScratchSpace

_TEXT_COLUMNS = (
    "field_id entity_name domain_name node_level table_name attribute_name logical_datatype "
    "parent_column is_key_gen feild_for_key key_transfer is_key_moveup field_for_entity_transfer "
    "column_name parent_node node_path ri_node key_fields entity_transfer key_moveup_feilds"
).split()


def _split_pipe_delimited(column: str) -> str:
    return f"coalesce(split({column}, '[|]'), array())"


def clean_fields(mapping_df: DataFrame) -> DataFrame:
    """Trim all mapping rows, convert flags to booleans and parse delimited strings."""
    trimmed_df = mapping_df.selectExpr(
        *(f"nullif(trim({name}), '') AS {name}" for name in _TEXT_COLUMNS),
        "current_ind <=> 'Y' AS is_current",
        "root_flag <=> 1 AS is_root",
    )
    slot = struct(
        name="concat('KEY', slot_no)",
        node="substring_index(item, '.', 1)",
        key="get(split(item, '[.]', 2), 1)",
    )
    transfer = struct(
        entity="parts[0]",
        attribute="parts[1]",
        spec_id="parts[2]",
        is_key="parts[3] = 'T'",
    )
    last_digit = (
        "try_cast(regexp_extract(field_for_entity_transfer, '(?s).*([0-9])') AS INT)"
    )
    return trimmed_df.selectExpr(
        "field_id",
        "upper(domain_name) AS domain_nm",
        "entity_name",
        "table_name",
        "attribute_name",
        "column_name",
        "logical_datatype",
        "parent_column",
        "is_root",
        "is_key_gen <=> 'T' AS is_key_gen",
        "is_key_moveup <=> 'T' AS is_key_moveup",
        "nullif(split_part(parent_node, '|', 1), '') AS parent_entity",
        "nullif(split_part(parent_node, '|', 2), '') AS parent_spec_id",
        f"{_split_pipe_delimited('feild_for_key')} AS key_members",
        f"{_split_pipe_delimited('key_transfer')} AS key_slots",
        "is_current",
        "node_level",
        "parent_node",
        "ri_node",
        """CASE node_level WHEN '0' THEN array() WHEN '1' THEN split(node_path, '[|]') END
           AS first_steps""",
        f"{_split_pipe_delimited('key_fields')} AS key_fields",
        f"transform({_split_pipe_delimited('key_fields')}, (item, slot_no) -> {slot}) AS slots",
        "key_moveup_feilds IS NOT NULL AS has_move_up",
        "nullif(regexp_extract(key_moveup_feilds, '(?s)(.*)[|]'), '') AS move_up_column",
        "nullif(regexp_extract(key_moveup_feilds, '(?s).*[|](.*)'), '') AS move_up_field_id",
        f"""transform(transform({_split_pipe_delimited("entity_transfer")}, item -> split(item, '_')),
                      parts -> IF(size(parts) = 4, {transfer}, NULL)) AS transfers""",
        f"nvl2(field_for_entity_transfer, coalesce({last_digit}, -1), NULL) AS transfer_no",
    )


def load_mapping(
    mapping_df: DataFrame, max_rows: int = MAX_CONFIGURATION_ROWS
) -> Mapping:
    """Load the mapping table into the specs that drive shredding, reference checks and loading."""
    return Mapping.from_fields(
        collect_configuration(clean_fields(mapping_df), max_rows)
    )


def get_spec_roots(fields_df: DataFrame) -> DataFrame:
    """Return the root row of each spec, with `field_id` renamed to `spec_id`."""
    return fields_df.filter("is_current AND is_root").withColumnRenamed(
        "field_id", "spec_id"
    )


def get_spec_columns(fields_df: DataFrame) -> DataFrame:
    """Return the current rows that define a spec's columns, with its `spec_id` and `spec_slots`."""
    roots_df = get_spec_roots(fields_df).selectExpr(
        "spec_id", "slots.name AS spec_slots", *SPEC_KEY
    )
    return fields_df.filter("is_current").join(roots_df, list(SPEC_KEY))


def resolve_paths(fields_df: DataFrame) -> DataFrame:
    """Resolve each spec's path through its ancestors, marking failures as CYCLE or ORPHAN."""
    roots_df = get_spec_roots(fields_df)
    parents_df = roots_df.selectExpr(
        "spec_id AS parent_spec_id",
        "entity_name AS parent_entity",
        "true AS has_parent",
    )
    links_df = roots_df.join(
        parents_df, ["parent_spec_id", "parent_entity"], "left"
    ).selectExpr(
        "spec_id AS node",
        "parent_spec_id AS next",
        "(has_parent IS NULL OR node_level IN ('0', '1')) IS TRUE AS is_end",
        "IF(is_end, first_steps, nvl2(entity_name, array(entity_name), NULL)) AS trail",
    )
    resolved_df = resolve_chains(
        links_df, "concat(far, trail)", ScratchSpace(fields_df.sparkSession)
    )
    return roots_df.join(
        resolved_df, roots_df.spec_id == resolved_df.node, "left"
    ).selectExpr(
        "spec_id",
        "CASE WHEN node IS NULL THEN 'CYCLE' ELSE nvl2(trail, 'OK', 'ORPHAN') END AS path_status",
        "array_join(trail, '|') AS spec_path",
        "array_size(trail) AS n_steps",
    )


def resolve_links(fields_df: DataFrame) -> DataFrame:
    """Resolve each reference rule, move-up and transfer in the current rows to its target row."""

    def link_struct(
        kind: str, target_id: str, item_no: str = "0", **extra_fields: str
    ) -> str:
        extra_fields = {
            "named_entity": literal(None),
            "name": literal(None),
            **extra_fields,
        }
        return struct(
            link_kind=literal(kind), item_no=item_no, named_id=target_id, **extra_fields
        )

    rule = link_struct("RI", "ri_node")
    move_up = link_struct("MOVE_UP", "move_up_field_id", name="move_up_column")
    transfer = link_struct(
        "TRANSFER",
        "item.spec_id",
        "item_no",
        named_entity="item.entity",
        name="item.attribute",
    )
    links_df = fields_df.filter("is_current").selectExpr(
        "field_id",
        f"""inline(concat(
            IF(ri_node IS NULL, array(), array({rule})),
            IF(has_move_up, array({move_up}), array()),
            transform(transfers, (item, item_no) -> {transfer})))""",
    )
    targets_df = fields_df.selectExpr(
        "field_id AS named_id",
        "table_name",
        "column_name",
        "IF(is_current AND is_root, entity_name, NULL) AS spec_entity",
        "true AS found",
    )
    return links_df.join(targets_df, "named_id", "left").selectExpr(
        "field_id",
        "link_kind",
        "item_no",
        "IF(link_kind = 'TRANSFER', spec_entity = named_entity, found) IS TRUE AS resolved",
        "IF(resolved, named_id, NULL) AS target_field_id",
        "IF(resolved, table_name, NULL) AS target_table",
        "IF(resolved, IF(link_kind = 'RI', column_name, name), NULL) AS link_name",
    )


def describe_specs(fields_df: DataFrame) -> DataFrame:
    """Return one row per spec with its path, columns, key slots and effective reference rule."""
    columns_df = aggregate(
        get_spec_columns(fields_df),
        ["spec_id"],
        """sort_array(collect_list(struct(field_id, attribute_name, column_name, logical_datatype)))
           AS columns""",
        """max_by(struct(attribute_name, ri_node), field_id) FILTER (WHERE ri_node IS NOT NULL)
           AS rule""",
    ).selectExpr(
        "spec_id", "columns", "rule.attribute_name AS ri_attribute", "rule.ri_node"
    )
    targets_df = fields_df.selectExpr(
        "field_id AS ri_node", "table_name AS ri_table", "column_name AS ri_column"
    )
    return (
        get_spec_roots(fields_df)
        .join(resolve_paths(fields_df), "spec_id")
        .join(columns_df.join(targets_df, "ri_node", "left"), "spec_id", "left")
        .selectExpr(
            "spec_id",
            "domain_nm",
            "entity_name",
            "node_level",
            "table_name",
            "spec_path",
            "coalesce(columns.attribute_name, array()) AS attribute_names",
            "coalesce(columns.column_name, array()) AS column_names",
            "coalesce(columns.logical_datatype, array()) AS logical_types",
            "key_fields AS key_slots",
            "ri_attribute",
            "ri_table",
            "ri_column",
        )
    )


def find_mapping_errors(fields_df: DataFrame) -> DataFrame:
    """Validate the current mapping rows and return one row per field and error type."""
    current_df = fields_df.filter("is_current")
    columns_df = get_spec_columns(fields_df)
    ranked_df = columns_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY spec_id, column_name ORDER BY field_id) AS use_no",
    )
    invalid_rows_by_error = {
        "UNKNOWN_TYPE": current_df.filter(
            f"array_contains({literal(SPARK_TYPES)}, logical_datatype) IS NOT TRUE"
        ),
        "NO_SPEC": current_df.join(columns_df, "field_id", "left_anti"),
        "NO_PATH": resolve_paths(fields_df)
        .filter("path_status <> 'OK'")
        .withColumnRenamed("spec_id", "field_id"),
        "BAD_LINK": resolve_links(fields_df).filter("NOT resolved"),
        "BAD_SLOT": columns_df.filter("size(array_except(key_slots, spec_slots)) > 0"),
        "REPEATED_COLUMN": ranked_df.filter("use_no > 1 AND column_name IS NOT NULL"),
    }
    errors_df = union_all(
        df.selectExpr("field_id", f"'{error}' AS problem")
        for error, df in invalid_rows_by_error.items()
    )
    return errors_df.distinct().join(
        current_df.select("field_id", "domain_nm"), "field_id"
    )
