-- The reference for plans/pay_runs.py, over "rows" (data rows with numeric rates) and "records".
-- name: backpay_owed
with dated as (
    select *, year(date) as y, dayofyear(date) // 14 as f from rows where date is not null and rate is not null),
votes as (select filepath, sheet, y, f, count(*) as n from dated group by all),
periods as (
    select filepath, sheet, y, f from votes
    qualify row_number() over (partition by filepath, sheet order by n desc, y, f) = 1),
filed as (
    select d.first_name, d.last_name, d.dob, d.date, d.rate, p.y, p.f
    from dated d join periods p using (filepath, sheet)
    qualify row_number() over (partition by d.first_name, d.last_name, d.dob, d.date, p.y, p.f
                               order by d.filepath, d.sheet, d.row) = 1),
ends as (
    select distinct first_name, last_name, dob, date,
           first_value(rate) over days as old, last_value(rate) over days as new
    from filed window days as (partition by first_name, last_name, dob, date order by y, f
                               rows between unbounded preceding and unbounded following))
select first_name, last_name, dob, count(*) as corrected_days, sum(8 * (new - old)) as amount
from ends where old <> new group by all;
-- name: retention_by_hire_cohort
with present as (
    select distinct first_name, last_name, dob, date_trunc('month', date)::date as month
    from records where date is not null),
cohorts as (select first_name, last_name, dob, min(month) as cohort from present group by all),
sizes as (select cohort, count(*) as n from cohorts group by all),
months as (
    select cohort, n, unnest(range(0, datediff('month', cohort, (select max(month) from present)) + 1)) as m
    from sizes)
select months.cohort as cohort_month, m::int as months_after, n as cohort_size,
       count(p.month) as employees, count(p.month) / n as share
from months left join (
    select c.cohort, p.month from present p join cohorts c
    on p.first_name is not distinct from c.first_name and p.last_name is not distinct from c.last_name
    and p.dob is not distinct from c.dob) p
on p.cohort = months.cohort and p.month = months.cohort + to_months(m::int)
group by 1, 2, 3;
