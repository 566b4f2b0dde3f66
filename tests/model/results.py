"""Helpers for declaring a job's expected output."""

from collections import defaultdict

MESSAGE_POSITION_SCHEMA = "msg_partition int, msg_offset bigint"
NODE_POSITION_SCHEMA = f"{MESSAGE_POSITION_SCHEMA}, node_pos string"
DECIMAL = "decimal(38,10)"


def returns(schema, unchecked=""):
    """Attach an output schema to a function that computes a job's expected rows.

    The function must have the same name as the job. `unchecked` declares additional
    columns whose values are tested separately.
    """

    def decorator(func):
        func.columns, func.unchecked = schema, unchecked
        return func

    return decorator


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups.items()
