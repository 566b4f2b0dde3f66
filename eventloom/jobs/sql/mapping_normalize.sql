WITH trimmed AS (
    SELECT
        nullif(trim(COLUMNS(* EXCLUDE (root_flag, current_ind)), ' '), ''),
        root_flag,
        current_ind
    FROM event_map
)
SELECT
    field_id,
    upper(domain_name) AS domain_nm,
    entity_name,
    table_name,
    attribute_name,
    column_name,
    logical_datatype,
    parent_column,
    coalesce(root_flag = 1, false) AS is_root,
    coalesce(is_key_gen = 'T', false) AS is_key_gen,
    coalesce(is_key_moveup = 'T', false) AS is_key_moveup,
    nullif(string_split(parent_node, '|')[1], '') AS parent_entity,
    nullif(string_split(parent_node, '|')[2], '') AS parent_spec_id,
    coalesce(string_split(feild_for_key, '|'), []) AS key_members,
    coalesce(string_split(key_transfer, '|'), []) AS key_slots
FROM trimmed
WHERE current_ind = 'Y'
