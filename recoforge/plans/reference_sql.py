"""DuckDB SQL stating what some jobs return, used to test them.

Each query reads the tables as views named after them (ratings_train,
cart_lines, ...). Only jobs whose result SQL can state exactly have an entry.
"""

DROP_NULL_KEYS = """
select user_id, parent_asin, rating, timestamp from ratings_train
where user_id is not null and parent_asin is not null and rating is not null
"""

INTERACTION_MATRIX = """
select user_id, parent_asin, sum(rating::double) as rating, count(*) as n
from ratings_train
where user_id is not null and parent_asin is not null and rating is not null
group by 1, 2
"""

EDA_PROFILE = """
with whole as (
  select count(*) as rows, count(distinct user_id) as users, count(distinct parent_asin) as items,
         min(rating) as min_rating, max(rating) as max_rating
  from ratings_train)
select r.rating, r.rating_rows, w.rows, w.users, w.items, w.min_rating, w.max_rating
from (select rating, count(*) as rating_rows from ratings_train group by 1) r, whole w
"""

SINGLE_PASS_FILTER = """
with r as (select * from ratings_train
           where user_id is not null and parent_asin is not null and rating is not null),
u as (select user_id from r group by 1 having count(*) >= 5),
i as (select parent_asin from r group by 1 having count(*) >= 5)
select user_id, parent_asin, trunc(rating)::int as rating, timestamp from r
where user_id in (select user_id from u) and parent_asin in (select parent_asin from i)
"""

MEAN_BIAS = """
with r as (select * from ratings_train
           where user_id is not null and parent_asin is not null and rating is not null and rating > 0),
mu as (select avg(rating) as mu from r)
select 'user' as kind, user_id as id, count(*) as n, avg(rating) - (select mu from mu) as bias
from r group by user_id
union all
select 'item', parent_asin, count(*), avg(rating) - (select mu from mu) from r group by parent_asin
"""

ITEM_POPULARITY = """
with h as (
  select t.user_id, t.parent_asin, sum(t.rating) as value from ratings_train t
  where t.user_id in (select user_id from model_users) and t.parent_asin in (select parent_asin from model_items)
    and t.rating is not null
  group by 1, 2)
select i.parent_asin, count(h.user_id) filter (where h.value > 0) as popularity
from model_items i left join h on h.parent_asin = i.parent_asin
group by 1
"""

CONTENT_SCORES = """
with h as (
  select t.user_id, t.parent_asin, sum(t.rating::double) as value from ratings_train t
  where t.user_id in (select user_id from model_users) and t.parent_asin in (select parent_asin from model_items)
    and t.rating is not null
  group by 1, 2),
s as (
  select h.user_id, n.neighbour_asin as parent_asin, sum(h.value * n.sim::double) as num, sum(n.sim::double) as den
  from h join item_neighbours n on n.parent_asin = h.parent_asin
  where n.neighbour_asin in (select parent_asin from model_items)
  group by 1, 2)
select user_id, parent_asin, num, den,
       case when den > 1e-9 then num / den else (select global_mean from model_info) end as content
from s
"""

SIMILAR_ITEMS_ALL = """
select parent_asin, rank, neighbour_asin, sim from (
  select parent_asin, neighbour_asin, sim,
         row_number() over (partition by parent_asin order by sim desc, neighbour_asin) as rank
  from item_neighbours
  where neighbour_asin <> parent_asin and parent_asin in (select parent_asin from model_items))
where rank <= 8
"""

MODEL_SUMMARY_COUNTS = """
select (select count(*) from model_users) as users, (select count(*) from model_items) as items
"""

POPULARITY_THRESHOLD = """
with c as (select parent_asin, count(*) as cnt from ratings_train where parent_asin is not null group by 1),
t as (select count(*) as products, quantile_cont(cnt, 0.8) as threshold from c)
select t.products, t.threshold, (select count(*) from c where cnt >= t.threshold) as popular from t
"""

RATINGS_REJECTS = """
with tagged as (
  select *, case when user_id is null then 'null_user' when parent_asin is null then 'null_item'
                 when rating is null then 'null_rating' when rating < 1 or rating > 5 then 'rating_out_of_range'
            end as reason
  from ratings_train),
good as (select user_id, parent_asin, rating, timestamp, count(*) as c from tagged where reason is null group by all),
counts as (
  select reason, count(*) as n from tagged where reason is not null group by 1
  union all select 'exact_copy', coalesce(sum(c - 1), 0) from good),
reasons(reason) as (values ('null_user'), ('null_item'), ('null_rating'), ('rating_out_of_range'), ('exact_copy'))
select r.reason, coalesce(c.n, 0)::bigint as count from reasons r left join counts c using (reason)
"""

BASKET_TOTALS = """
with l as (select distinct * from cart_lines),
m as (
  select basket_id, parent_asin, count(*) as n, sum(qty) as s, arg_min(qty, line_no) as q0, arg_min(price, line_no) as p
  from l group by 1, 2)
select basket_id, count(*) as lines,
       sum(case when n = 1 then q0 else least(s, 99) end)::bigint as count,
       coalesce(sum(case when p is not null then p * (case when n = 1 then q0 else least(s, 99) end) end), 0)::double as subtotal,
       coalesce(sum(case when p is null then (case when n = 1 then q0 else least(s, 99) end) end), 0)::bigint as unpriced
from m group by 1
"""

RATINGS_AS_OF = """
with h as (select user_id, 'valid' as split, parent_asin, rating, timestamp from ratings_valid
           union all select user_id, 'test', parent_asin, rating, timestamp from ratings_test),
e as (select parent_asin, rating, timestamp from ratings_train union all select parent_asin, rating, timestamp from h)
select h.user_id, h.split, h.parent_asin, h.rating, h.timestamp, count(e.rating) as ratings_before, avg(e.rating::double) as mean_before
from h left join e on e.parent_asin = h.parent_asin and e.timestamp < h.timestamp and e.rating is not null
group by all
"""

RATING_TREND = """
with d as (
  select parent_asin, (epoch_ms(timestamp))::date as day, count(*) as n, sum(rating::double) as total
  from ratings_train where parent_asin is not null and rating is not null group by 1, 2),
s as (
  select parent_asin, day, sum(n) over now as n, sum(total) over now as total, sum(n) over earlier as n0, sum(total) over earlier as total0
  from d window
    now as (partition by parent_asin order by day range between interval 29 days preceding and current row),
    earlier as (partition by parent_asin order by day range between interval 59 days preceding and interval 30 days preceding))
select parent_asin, day, n::bigint as ratings_30d, total / n as mean_30d, total / n - total0 / n0 as change from s
"""

REVIEW_RINGS = """
with r as (select distinct user_id, parent_asin, timestamp as at from ratings_train
           where user_id is not null and parent_asin is not null and rating is not null),
m as (select distinct a.user_id as user_a, b.user_id as user_b, a.parent_asin
      from r a join r b on a.parent_asin = b.parent_asin and a.user_id < b.user_id and abs(a.at - b.at) <= 7 * 86400000)
select user_a, user_b, count(*) as products, list_sort(list(parent_asin)) as parent_asins from m group by 1, 2 having count(*) >= 3
"""

ORACLE_SQL = {
    "ratings_as_of": RATINGS_AS_OF,
    "rating_trend": RATING_TREND,
    "review_rings": REVIEW_RINGS,
    "popularity_threshold": POPULARITY_THRESHOLD,
    "ratings_rejects": RATINGS_REJECTS,
    "basket_totals": BASKET_TOTALS,
    "drop_null_keys": DROP_NULL_KEYS,
    "interaction_matrix": INTERACTION_MATRIX,
    "eda_profile": EDA_PROFILE,
    "single_pass_filter": SINGLE_PASS_FILTER,
    "mean_bias": MEAN_BIAS,
    "item_popularity": ITEM_POPULARITY,
    "content_scores": CONTENT_SCORES,
    "similar_items_all": SIMILAR_ITEMS_ALL,
}
