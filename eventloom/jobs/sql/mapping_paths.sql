WITH RECURSIVE trimmed AS (
    SELECT
        nullif(trim(COLUMNS(* EXCLUDE (root_flag, current_ind)), ' '), ''),
        root_flag,
        current_ind
    FROM event_map
),
specs AS (
    SELECT
        *,
        coalesce(node_level IN ('0', '1'), false) AS is_top,
        string_split(parent_node, '|') AS parent
    FROM trimmed
    WHERE current_ind = 'Y' AND root_flag = 1
),
links AS (
    SELECT child.*, above.field_id AS parent_id
    FROM specs AS child
    LEFT JOIN specs AS above
        ON NOT child.is_top
        AND above.entity_name = child.parent[1]
        AND above.field_id = child.parent[2]
),
ended (field_id, spec_path) AS (
    SELECT field_id, CASE node_level WHEN '0' THEN '' WHEN '1' THEN node_path END
    FROM links
    WHERE parent_id IS NULL
    UNION ALL
    SELECT links.field_id, if(spec_path = '', '', spec_path || '|') || entity_name
    FROM links
    JOIN ended ON ended.field_id = links.parent_id
)
SELECT
    specs.field_id AS spec_id,
    CASE
        WHEN ended.field_id IS NULL THEN 'CYCLE'
        WHEN spec_path IS NULL THEN 'ORPHAN'
        ELSE 'OK'
    END AS path_status,
    spec_path,
    CAST(if(spec_path = '', 0, len(string_split(spec_path, '|'))) AS INTEGER) AS n_steps
FROM specs
LEFT JOIN ended ON ended.field_id = specs.field_id
