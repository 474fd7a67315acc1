"""Independent SQL statements of the network jobs, for DuckDB over the stored tables.

The iterative results are recursive queries that run a fixed number of synchronous rounds.
"""

from stationlens.plans.batch_sql import CLEAN_CTE, ENRICHED_CTE

GRAPH_CTE = """
v as (select distinct station_id from stations where station_id is not null),
marked as (
  select e.*, e.src_station_id in (select station_id from v) as src_ok,
         e.dst_station_id in (select station_id from v) as dst_ok
  from edges e
),
valid as (
  select src_station_id, dst_station_id, distance_m, line_id from marked
  where coalesce(src_ok, false) and coalesce(dst_ok, false)
)"""

GRAPH_VERTICES_SQL = "with " + GRAPH_CTE + " select station_id from v"

VALID_EDGES_SQL = "with " + GRAPH_CTE + " select * from valid"

INVALID_EDGES_SQL = "with " + GRAPH_CTE + """
select src_station_id, dst_station_id, distance_m, line_id,
       case when not coalesce(src_ok, false) and not coalesce(dst_ok, false) then 'both'
            when not coalesce(src_ok, false) then 'src' else 'dst' end as missing_end
from marked where not (coalesce(src_ok, false) and coalesce(dst_ok, false))"""

DEGREE_CTE = GRAPH_CTE + """,
deg as (
  select station_id, cast(count(*) as double) as degree from (
    select src_station_id as station_id from valid union all select dst_station_id from valid
  ) group by station_id
)"""

GRAPH_DEGREE_SQL = "with " + DEGREE_CTE + " select station_id, degree from deg"


def pagerank_cte(rounds: int) -> str:
    """Ranks after ``rounds`` synchronous rounds, rescaled to sum to the vertex count, as ``pr``."""
    return DEGREE_CTE + f""",
od as (select src_station_id as s, count(*) as n from valid group by 1),
links as (
  select v2.src_station_id as s, v2.dst_station_id as d, 1e0 / od.n as w
  from valid v2 join od on v2.src_station_id = od.s
  union all select station_id, station_id, 0e0 from v
),
iter(it, station_id, rank) as (
  select 0, station_id, 0.15e0 from v
  union all
  select it + 1, l.d, 0.15e0 + 0.85e0 * sum(i.rank * l.w)
  from iter i join links l on l.s = i.station_id
  where it < {rounds}
  group by it, l.d
),
last_round as (select station_id, rank from iter where it = {rounds}),
pr as (
  select station_id, rank * (select count(*) from last_round) / (select sum(rank) from last_round)
         as pagerank
  from last_round
)"""


GRAPH_PAGERANK_20_ROUNDS_SQL = "with recursive " + pagerank_cte(20) + " select station_id, pagerank from pr"

# Two hundred rounds: the fixed point to far better than the 0.0001 stopping tolerance.
GRAPH_PAGERANK_FIXED_POINT_SQL = "with recursive " + pagerank_cte(200) + " select station_id, pagerank from pr"


def diffusion_sql(rounds: int = 5, alpha: float = 0.7, decay: bool = False) -> str:
    factor = alpha if decay else 1.0
    return "with recursive " + ENRICHED_CTE + ", " + GRAPH_CTE + f""",
snap as (select station_id, pollution_index from enriched where ts = (select max(ts) from enriched)),
seeds as (
  select v.station_id, coalesce(s.pollution_index, 0e0) as seed
  from v left join snap s on s.station_id = v.station_id
),
pairs as (
  select dst_station_id as r, src_station_id as s, false as self from valid
  union all select src_station_id, dst_station_id, false from valid
  union all select station_id, station_id, true from v
),
iter(it, station_id, x) as (
  select 0, station_id, seed * {factor}e0 from seeds
  union all
  select it + 1, p.r,
         case when count(*) filter (where not p.self) > 0
              then {alpha}e0 * max(i.x) filter (where p.self)
                   + {1.0 - alpha}e0 * (sum(i.x) filter (where not p.self)
                                        / count(*) filter (where not p.self))
              else max(i.x) filter (where p.self) end
  from iter i join pairs p on p.s = i.station_id
  where it < {rounds}
  group by it, p.r
)
select station_id, x as pi_after from iter where it = {rounds}
order by pi_after desc, station_id"""


GRAPH_DIFFUSION_SQL = diffusion_sql()
GRAPH_DIFFUSION_DECAY_SQL = diffusion_sql(decay=True)

SEED_VERTICES_SQL = "with " + ENRICHED_CTE + ", " + GRAPH_CTE + """,
snap as (select station_id, pollution_index from enriched where ts = (select max(ts) from enriched))
select v.station_id, coalesce(s.pollution_index, 0e0) as seed
from v left join snap s on s.station_id = v.station_id"""

MONITOR_DRIFT_SQL = "with " + CLEAN_CTE + "," + GRAPH_CTE + """,
means as (
  select station_id, cast(date_trunc('month', ts) as date) as month, avg(pm25) as pm25_mean
  from clean where pm25 <> -999 group by all
)
select m.station_id, m.month, any_value(m.pm25_mean) as pm25_mean, count(*) as neighbour_count,
       avg(o.pm25_mean) as neighbour_mean, any_value(m.pm25_mean) - avg(o.pm25_mean) as drift
from means m join means o on m.month = o.month and m.station_id <> o.station_id
where exists (select 1 from valid where (src_station_id = m.station_id and dst_station_id = o.station_id)
                                     or (dst_station_id = m.station_id and src_station_id = o.station_id))
group by m.station_id, m.month"""
