"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from cakeledger.functions.columns import (
    differs,
    gid_to_id,
    local_date,
    local_wall_time,
    parse_instant,
    parse_money,
    parse_whole_number,
    utc_offset_minutes,
    week_start,
    zone_day_start,
)
