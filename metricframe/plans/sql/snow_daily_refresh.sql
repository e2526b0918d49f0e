-- Daily job for 2025-03-10: season 2024 loaded to 2025-03-04, the six days to 2025-03-10 reloaded,
-- then leader, freshness and alerts read from the compacted season table.
with st(state, code) as (values ('Alabama', 'AL'), ('Alaska', 'AK'), ('Arizona', 'AZ'), ('Arkansas', 'AR'), ('California', 'CA'), ('Colorado', 'CO'), ('Connecticut', 'CT'), ('Delaware', 'DE'), ('Florida', 'FL'), ('Georgia', 'GA'), ('Hawaii', 'HI'), ('Idaho', 'ID'), ('Illinois', 'IL'), ('Indiana', 'IN'), ('Iowa', 'IA'), ('Kansas', 'KS'), ('Kentucky', 'KY'), ('Louisiana', 'LA'), ('Maine', 'ME'), ('Maryland', 'MD'), ('Massachusetts', 'MA'), ('Michigan', 'MI'), ('Minnesota', 'MN'), ('Mississippi', 'MS'), ('Missouri', 'MO'), ('Montana', 'MT'), ('Nebraska', 'NE'), ('Nevada', 'NV'), ('New Hampshire', 'NH'), ('New Jersey', 'NJ'), ('New Mexico', 'NM'), ('New York', 'NY'), ('North Carolina', 'NC'), ('North Dakota', 'ND'), ('Ohio', 'OH'), ('Oklahoma', 'OK'), ('Oregon', 'OR'), ('Pennsylvania', 'PA'), ('Rhode Island', 'RI'), ('South Carolina', 'SC'), ('South Dakota', 'SD'), ('Tennessee', 'TN'), ('Texas', 'TX'), ('Utah', 'UT'), ('Vermont', 'VT'), ('Virginia', 'VA'), ('Washington', 'WA'), ('West Virginia', 'WV'), ('Wisconsin', 'WI'), ('Wyoming', 'WY')),
raw as (select * from ski_sites
        where "type" in ('Alpine', 'Both')
          and not ((name = 'Harrow Creek Ski Area' and long = -117.43) or (name = 'Sablewood Ski Area' and long = -119.9))),
sites as (select md5(r.name || '-' || r.state) as id, any_value(r.name || ' (' || st.code || ')') as NAME,
                 any_value(r.state) as STATE, avg(lat) as lat, avg(long) as long
          from raw r join st on r.state = st.state group by 1),
sc as (select id, NAME, STATE,
              cast(floor((cast(cast(long as varchar) as decimal(20,8)) + 125) * 100) as integer) as col,
              cast(floor((50 - cast(cast(lat as varchar) as decimal(20,8))) * 100) as integer) as "row"
       from sites),
bf_known as (select * from snow_cells where issued_at <= timestamptz '2025-03-04 23:59:59.999999+00'
               and observed_at >= date '2024-10-01' and observed_at <= date '2025-03-04'),
bf_days as (select observed_at from bf_known group by 1
               having count(distinct layer) filter (where layer in ('daily', 'season')) = 2),
bf_lc as (select observed_at, "row", col,
              arg_max(value, issued_at) filter (where layer = 'daily') as snowfall_24h,
              arg_max(value, issued_at) filter (where layer = 'season') as snowfall_ytd
       from bf_known group by observed_at, "row", col),
bf as (select sc.id, lc.observed_at, lc.snowfall_24h, lc.snowfall_ytd,
                  cast(year(lc.observed_at) - case when month(lc.observed_at) < 10 then 1 else 0 end as integer) as season
           from sc join bf_lc lc on sc."row" = lc."row" and sc.col = lc.col
           where lc.observed_at in (select observed_at from bf_days)),
rf_known as (select * from snow_cells where issued_at <= timestamptz '2025-03-10 23:59:59.999999+00'
               and observed_at >= date '2025-03-05' and observed_at <= date '2025-03-10'),
rf_days as (select observed_at from rf_known group by 1
               having count(distinct layer) filter (where layer in ('daily', 'season')) = 2),
rf_lc as (select observed_at, "row", col,
              arg_max(value, issued_at) filter (where layer = 'daily') as snowfall_24h,
              arg_max(value, issued_at) filter (where layer = 'season') as snowfall_ytd
       from rf_known group by observed_at, "row", col),
rf as (select sc.id, lc.observed_at, lc.snowfall_24h, lc.snowfall_ytd,
                  cast(year(lc.observed_at) - case when month(lc.observed_at) < 10 then 1 else 0 end as integer) as season
           from sc join rf_lc lc on sc."row" = lc."row" and sc.col = lc.col
           where lc.observed_at in (select observed_at from rf_days)),
store as (select * from rf union all
          select * from bf where observed_at not in (select distinct observed_at from rf)),
compacted as (select s.id, s.observed_at, s.snowfall_24h, s.snowfall_ytd, sc.NAME
              from store s join sc on s.id = sc.id where s.season = 2024 and s.snowfall_24h >= 0),
leader as (select 'leader' as kind, NAME, observed_at, snowfall_24h as value from compacted
           order by snowfall_24h desc, id asc limit 1),
fresh as (select 'freshness' as kind, cast(null as varchar) as NAME, max(observed_at) as observed_at,
                 cast(count(distinct id) as double) as value
          from compacted where observed_at = (select max(observed_at) from compacted)),
alerts as (select 'alert' as kind, NAME, max(observed_at) as observed_at, arg_max(snowfall_24h, observed_at) as value
           from compacted where NAME in ('Larkspur Basin Ski Area (CO)', 'Tamarack Ridge Ski Area (CO)', 'Quillon Bowl Ski Area (CO)') group by NAME)
select * from leader
union all select * from fresh
union all select * from alerts where value >= 6.0
