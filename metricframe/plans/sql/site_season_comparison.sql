-- Season-to-date maxima for the twelve biggest sites, 2022 and 2023 against Other.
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
lc as (select observed_at, "row", col,
              arg_max(value, issued_at) filter (where layer = 'daily') as snowfall_24h,
              arg_max(value, issued_at) filter (where layer = 'season') as snowfall_ytd
       from snow_cells group by observed_at, "row", col),
readings as (select sc.id, lc.observed_at, lc.snowfall_24h, lc.snowfall_ytd
             from sc join lc on sc."row" = lc."row" and sc.col = lc.col),
valid as (select r.*, sc.NAME, sc.STATE from readings r join sc on r.id = sc.id where r.snowfall_24h >= 0),
s as (select *, cast(year(observed_at) - case when month(observed_at) < 10 then 1 else 0 end as integer) as season from valid),
d as (select *, cast(date_diff('day', make_date(season, 10, 1), observed_at) + 1 as integer) as day_in_season from s),
r as (select * from d where day_in_season < 231),
top as (select NAME from r group by 1 order by max(snowfall_ytd) desc nulls last, NAME asc limit 12),
l as (select r.*, case when season in (2022, 2023) then cast(season as varchar) else 'Other' end as series,
             season not in (2022, 2023) as is_other
      from r where NAME in (select NAME from top))
select NAME, series, is_other, day_in_season, max(snowfall_ytd) as max_snowfall_ytd from l group by 1, 2, 3, 4
