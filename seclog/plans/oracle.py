"""Reference SQL (DuckDB dialect) stating what each query returns, for tests.

Each constant is a complete query over the delivered tables registered as views under
their own names (``raw_syslog``, ``win_events``, ``probes``, ``alert_history``). The SQL
follows the definitions directly - the header pattern is applied with all its groups,
rankings use plain window functions - so it checks the Spark plans, which are written
differently for scale. Only the regular expressions are shared.
"""

from __future__ import annotations

from seclog.functions import patterns as P


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _day(ts: str) -> str:
    return f"cast(timezone('UTC', {ts}) as date)"


def _from_us(expr: str) -> str:
    return f"(to_timestamp(0) + to_microseconds(cast({expr} as bigint)))"


def _floor(ts: str, step: int) -> str:
    return _from_us(f"(epoch_us({ts}) - (epoch_us({ts}) % {step}))")


HDR = _q(P.HEADER)

HEADER_CTE = f"""
hp as (
  select ts, type, sender_ip, message, coalesce(regexp_matches(message, {HDR}), false) as header_ok
  from raw_syslog
),
h as (
  select ts, type, sender_ip, message, header_ok,
    case when header_ok then try_cast(regexp_extract(message, {HDR}, 1) as integer) end as syslog5424_pri,
    case when header_ok then regexp_extract(message, {HDR}, 2) end as date,
    case when header_ok then regexp_extract(message, {HDR}, 3) end as host_name,
    case when header_ok then regexp_extract(message, {HDR}, 4) end as program,
    case when header_ok then regexp_extract(message, {HDR}, 5) else message end as rest
  from hp
),
hh as (
  select *, coalesce(host_name, sender_ip) as host,
    case when strpos(rest, ']: ') > 0 then substr(rest, strpos(rest, ']: ') + 3) end as after_env
  from h
),
hn as (
  select *,
    case
      when program = 'sshd' and after_env is not null and contains(after_env, 'more authentication failures')
        then 'more authentication failures'
      when program = 'sshd' and after_env is not null and contains(after_env, 'check pass:') then 'check pass:'
      when program = 'sudo' and contains(rest, 'session') then 'session'
    end as marker
  from hh
),
stored as (select * from hn where marker is null)
"""

_PAM, _PAMU = _q(P.PAM_AUTH), _q(P.PAM_AUTH_USER)
_FI, _FP, _IU = _q(P.FAILED_INVALID_USER), _q(P.FAILED_PASSWORD), _q(P.INVALID_USER)
_AC, _CL = _q(P.ACCEPTED_PASSWORD), _q(P.CONNECTION_CLOSED)

RECORDS_CTE = HEADER_CTE + f""",
rb as (
  select *, case when program = 'sshd' then after_env end as body from stored
),
rbr as (
  select *,
    case
      when body is null then null
      when contains(body, 'pam_unix(sshd:auth):') then 'pam'
      when contains(body, 'Failed password') and contains(body, 'for invalid user') then 'fi'
      when contains(body, 'Failed password') then 'fp'
      when contains(body, 'input_userauth_request: invalid user') then 'iu'
      when contains(body, 'Accepted password for ') then 'ac'
      when contains(body, 'Connection closed by') then 'cl'
    end as br
  from rb
),
allrec as (
  select ts, host, message, program, rest,
    case br
      when 'pam' then nullif(regexp_extract(body, {_PAM}, 7), '')
      when 'fi' then nullif(regexp_extract(body, {_FI}, 2), '')
      when 'fp' then nullif(regexp_extract(body, {_FP}, 2), '')
      when 'iu' then ''
      when 'ac' then nullif(regexp_extract(body, {_AC}, 2), '')
      when 'cl' then nullif(regexp_extract(body, {_CL}, 2), '')
    end as rhost,
    case br
      when 'pam' then coalesce(nullif(regexp_extract(body, {_PAMU}, 8), ''), '')
      when 'fi' then nullif(regexp_extract(body, {_FI}, 1), '')
      when 'fp' then nullif(regexp_extract(body, {_FP}, 1), '')
      when 'iu' then nullif(regexp_extract(body, {_IU}, 1), '')
      when 'ac' then nullif(regexp_extract(body, {_AC}, 1), '')
    end as "user",
    case br
      when 'pam' then nullif(regexp_extract(body, {_PAM}, 1), '')
      when 'fi' then 'failure' when 'fp' then 'failure' when 'iu' then 'failure'
      when 'ac' then 'successful'
    end as authentication
  from rbr
),
records as (select ts, host, rhost, "user", authentication, message from allrec where rhost is not null)
"""

INGEST_SYSLOG_SQL = "with " + HEADER_CTE + f"""
select ts, sender_ip, message, syslog5424_pri, date, host, program, header_ok, 'syslog' as destination,
  {_day('ts')} as event_date from stored
union all
select ts, sender_ip, message, syslog5424_pri, date, host, program, header_ok, 'siem' as destination,
  {_day('ts')} as event_date from stored where program = 'sudo'
"""

SSHD_CONNECTION_RECORDS_SQL = "with " + RECORDS_CTE + "select * from records"

_SUDO = _q(P.SUDO_COMMAND)
SUDO_CTE = HEADER_CTE + f""",
sudo as (
  select ts, host, message, regexp_matches(rest, {_SUDO}) as parsed, rest from stored where program = 'sudo'
),
sudo_fields as (
  select ts, host, message,
    case when parsed then regexp_extract(rest, {_SUDO}, 1) end as "user",
    case when parsed then regexp_extract(rest, {_SUDO}, 2) end as tty,
    case when parsed then regexp_extract(rest, {_SUDO}, 3) end as pwd,
    case when parsed then regexp_extract(rest, {_SUDO}, 4) end as sudo_user,
    case when parsed then regexp_extract(rest, {_SUDO}, 5) end as command,
    parsed
  from sudo
)
"""

PARSE_SUDO_FIELDS_SQL = "with " + SUDO_CTE + "select * from sudo_fields"

SUDO_AUDIT_SQL = "with " + SUDO_CTE + """
select host, "user", sudo_user, command, count(*) as runs, min(ts) as first_ts, max(ts) as last_ts
from sudo_fields where parsed group by all
"""

NOISE_SINK_SQL = "with " + HEADER_CTE + """
select ts, sender_ip, host, program, message, marker from hn where marker is not null
"""

RAW_INPUT_VALIDATION_SQL = "with " + HEADER_CTE + r"""
select ts, sender_ip, message,
  case when message is null then 'null' when regexp_matches(message, '^\s*$') then 'blank' else 'no_header' end
    as reason,
  cast(octet_length(encode(message)) as integer) as bytes
from h where not header_ok
"""

ROUTE_BY_PRIORITY_SQL = "with " + HEADER_CTE + """,
p as (select ts, sender_ip, message, cast(floor(syslog5424_pri / 8) as integer) as facility,
        cast(syslog5424_pri % 8 as integer) as severity from h),
logs as (
  select *, unnest([
    case when facility in (4, 10) then 'auth' end,
    case when facility not in (4, 10) then 'syslog' end,
    case when facility = 0 then 'kern' end,
    case when facility = 2 then 'mail' end,
    case when facility = 2 and severity <= 3 then 'mail.err' end,
    case when facility = 7 and severity <= 2 then 'news.crit' end,
    case when facility = 7 and severity <= 3 then 'news.err' end,
    case when facility = 7 and severity <= 5 then 'news.notice' end,
    case when severity = 0 then 'emerg' end,
    case when facility in (2, 3) or (facility = 7 and severity <= 3) or severity >= 4 then 'console' end,
    'forward']) as log
  from p
)
select ts, sender_ip, message, facility, severity, log from logs where log is not null
"""

FACILITY_SEVERITY_COUNTS_SQL = "with " + HEADER_CTE + f"""
select {_day('ts')} as day, cast(floor(syslog5424_pri / 8) as integer) as facility,
  cast(syslog5424_pri % 8 as integer) as severity, count(*) as rows
from h group by all
"""

DUPLICATE_LINES_SQL = """
select ts, sender_ip, message, count(*) as copies from raw_syslog group by all having count(*) > 1
"""

HOST_IDENTITY_MAP_SQL = "with " + HEADER_CTE + """,
g as (select sender_ip, host_name, count(*) as rows, min(ts) as first_ts, max(ts) as last_ts from h group by all)
select *, count(host_name) over (partition by sender_ip) as names_for_sender from g
"""

_LOOSE = _q(P.LOOSE_HEADER)
UNPARSABLE_HOSTS_SQL = "with " + HEADER_CTE + f"""
select sender_ip, regexp_extract(message, {_LOOSE}, 3) as name, count(*) as rows,
  sum(case when regexp_extract(message, {_LOOSE}, 4) = 'sshd' then 1 else 0 end) as sshd_rows,
  sum(case when regexp_extract(message, {_LOOSE}, 4) = 'sudo' then 1 else 0 end) as sudo_rows
from h where not header_ok and regexp_matches(message, {_LOOSE}) group by all
"""

LOG_VOLUME_HOURLY_SQL = "with " + HEADER_CTE + f"""
select host, program, {_floor('ts', 3_600_000_000)} as hour, count(*) as rows,
  sum(coalesce(octet_length(encode(message)), 0)) as bytes
from hh group by all
"""

_MONTHS = "[" + ", ".join(_q(m) for m in P.MONTHS) + "]"
CLOCK_SKEW_BY_HOST_SQL = "with " + HEADER_CTE + f""",
parts as (
  select host, ts,
    list_position({_MONTHS}, regexp_extract(date, '^([A-Za-z]{{3}}) +([0-9]{{1,2}}) ([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}})$', 1)) as mon,
    cast(regexp_extract(date, '^([A-Za-z]{{3}}) +([0-9]{{1,2}}) ', 2) as integer) as d,
    cast(substr(date, length(date) - 7, 2) as integer) as hh,
    cast(substr(date, length(date) - 4, 2) as integer) as mi,
    cast(substr(date, length(date) - 1, 2) as integer) as ss,
    year(timezone('UTC', ts)) as y
  from hh where header_ok
),
cand as (
  select host, ts, y, mon, d, hh, mi, ss,
    epoch_us(make_timestamp(y, mon, d, hh, mi, ss)) as t0,
    epoch_us(make_timestamp(y - 1, mon, d, hh, mi, ss)) as t1
  from parts
),
delays as (
  select host, (epoch_us(ts) - case when t0 - epoch_us(ts) > 180 * 86400000000 then t1 else t0 end) / 1e6 as delay
  from cand
)
select host, count(*) as rows, median(delay) as median_delay_s, max(delay) as max_delay_s,
  min(delay) as min_delay_s, count(*) filter (where delay > 300) as late_rows
from delays group by host
"""

LOG_HOURS_CTE = "with " + HEADER_CTE + """,
bounds as (select epoch_us(min(ts)) // 3600000000 as h0, epoch_us(max(ts)) // 3600000000 as h1 from raw_syslog),
per as (select host, epoch_us(ts) // 3600000000 as hr, count(*) as rows from hh group by all),
stats as (
  select host, sum(rows) as s1, sum(rows * rows) as s2, any_value(h1 - h0 + 1) as n
  from per, bounds group by host
)
"""

HOST_VOLUME_ANOMALY_SQL = LOG_HOURS_CTE + f"""
, z as (
  select per.host, per.hr, per.rows, s1 / n as mean,
    sqrt(greatest((s2 * n - s1 * s1) / (n * n), 0)) as std
  from per join stats using (host)
)
select host, {_from_us('hr * 3600000000')} as hour, rows, mean, std, (rows - mean) / std as z
from z where std > 0 and (rows - mean) / std >= 3
"""

SSH_RUNS_CTE = RECORDS_CTE + """,
counted as (select ts, host, rhost from allrec),
ticks as (
  select host, rhost,
    case when epoch_us(ts) % 300000000 = 0 then epoch_us(ts)
         else epoch_us(ts) - epoch_us(ts) % 300000000 + 300000000 end as first_run
  from counted
),
runs as (select host, rhost, unnest([first_run, first_run + 300000000]) as run from ticks),
cnt as (select run, host, rhost, count(*) as n from runs group by all),
ranked as (
  select *, sum(n) over (partition by run, host) as host_rows,
    row_number() over (partition by run, host order by rhost is null, n desc, rhost) as src_rank
  from cnt
),
per_host as (
  select run, host, max(host_rows) as host_rows,
    sum(n) filter (where rhost is not null and src_rank <= 100) as count,
    list({'rhost': rhost, 'count': n} order by n desc, rhost) filter (where rhost is not null and src_rank <= 100)
      as connections
  from ranked group by run, host
),
top_hosts as (
  select *, row_number() over (partition by run order by host_rows desc, host) as host_rank from per_host
),
ssh_alerts as (
  select host, cast(count as bigint) as count, connections,
    'Failed SSH connections in last 10 min: ' || cast(count as varchar) || ' ' as message,
    """ + _from_us("run") + """ as ts, 'ssh' as rule,
    sha256('ssh|' || host || '|' || cast(run as varchar)) as alert_id, run
  from top_hosts where host_rank <= 500 and count >= 10
)
"""

SSH_ALERTS_REPLAY_SQL = "with " + SSH_RUNS_CTE + """
select host, count, connections, message, ts, rule, alert_id from ssh_alerts
"""

SSH_ALERT_EPISODES_SQL = "with " + SSH_RUNS_CTE + """,
g as (select *, run // 300000000 - row_number() over (partition by host order by run) as grp from ssh_alerts)
select host, min(ts) as first_run, max(ts) as last_run, count(*) as alerts, max(count) as max_count,
  sum(count) as total_count
from g group by host, grp
"""

FAILED_LOGINS_BY_USER_SQL = "with " + RECORDS_CTE + """
select "user", count(*) as failures, count(distinct rhost) filter (where rhost <> '') as sources,
  count(distinct host) as hosts, min(ts) as first_ts, max(ts) as last_ts
from records where authentication = 'failure' and "user" is not null group by "user"
"""

TOP_SOURCE_ADDRESSES_SQL = "with " + RECORDS_CTE + """,
c as (select rhost, count(*) as records, count(distinct host) as hosts from records where rhost <> '' group by rhost),
r as (select cast(row_number() over (order by records desc, rhost) as integer) as rank, * from c)
select rank, rhost, records, hosts from r where rank <= 100
"""

DISTINCT_SOURCES_PER_HOST_SQL = "with " + RECORDS_CTE + f"""
select host, {_day('ts')} as day, count(distinct rhost) filter (where rhost <> '') as sources, count(*) as records
from records group by all
"""

INVALID_USER_NAMES_SQL = "with " + RECORDS_CTE + """
select "user", count(*) as attempts, count(distinct rhost) filter (where rhost <> '') as sources,
  count(distinct host) as hosts
from records
where (contains(message, 'for invalid user') or contains(message, 'input_userauth_request: invalid user'))
  and "user" is not null
group by "user"
"""

ACCEPTED_LOGIN_INVENTORY_SQL = "with " + RECORDS_CTE + """
select host, "user", rhost, count(*) as logins, min(ts) as first_ts, max(ts) as last_ts
from records where authentication = 'successful' group by all
"""

NEW_SOURCE_FOR_USER_SQL = "with " + RECORDS_CTE + """,
s as (select * from records where authentication = 'successful'),
f as (select "user", rhost, min(ts) as ts from s group by all),
fh as (select f."user", f.rhost, f.ts, min(s.host) as host from f join s using ("user", rhost, ts) group by all),
p as (
  select fh.*, (select count(*) from s where s."user" = fh."user" and s.ts < fh.ts) as prior_logins from fh
)
select "user", rhost, ts, host, prior_logins from p where prior_logins > 0
"""

SUCCESS_AFTER_FAILURES_SQL = "with " + RECORDS_CTE + """,
s as (select * from records where authentication = 'successful'),
x as (
  select s.ts, s.host, s.rhost, s."user",
    (select count(*) from records r where r.authentication = 'failure' and r.host = s.host and r.rhost = s.rhost
       and r.ts > s.ts - interval 10 minute and r.ts <= s.ts) as failures
  from s
)
select * from x where failures >= 10
"""

SSH_ATTEMPT_SESSIONS_SQL = "with " + RECORDS_CTE + """,
r as (select * from records where rhost <> ''),
g as (
  select *, case when lag(ts) over w is null or epoch_us(ts) - epoch_us(lag(ts) over w) > 1800000000
                 then 1 else 0 end as brk
  from r window w as (partition by host, rhost order by ts)
),
s as (select *, sum(brk) over (partition by host, rhost order by ts rows unbounded preceding) as sid from g)
select host, rhost, min(ts) as start, max(ts) as "end", count(*) as records,
  count(*) filter (where authentication = 'failure') as failures, count(distinct "user") as users,
  bool_or(coalesce(authentication = 'successful', false)) as succeeded
from s group by host, rhost, sid
"""

SOURCE_PROFILE_DAILY_SQL = "with " + RECORDS_CTE + f"""
select rhost, {_day('ts')} as day, count(*) as records,
  count(*) filter (where authentication = 'failure') as failures,
  count(*) filter (where authentication = 'successful') as successes,
  count(distinct host) as hosts, count(distinct "user") filter (where "user" <> '') as users,
  min(ts) as first_ts, max(ts) as last_ts
from records where rhost <> '' group by all
"""

_CHANNELS = ", ".join(_q(c) for c in P.ALWAYS_SHIPPED_CHANNELS)
BEATS_CTE = f"""
wmax as (select max(ts) as run_at from win_events),
beats as (
  select w.*, {_day('w.ts')} as event_date from win_events w, wmax
  where w.type = 'wineventlog' and (w.log_name in ({_CHANNELS})
    or (w.log_name = {_q(P.RECENT_ONLY_CHANNEL)} and w.ts >= wmax.run_at - interval {P.RECENT_ONLY_HOURS} hour))
)
"""

INGEST_WINDOWS_EVENTS_SQL = "with " + BEATS_CTE + """
select ts, type, event_id, host, log_name, source_name, record_number, level, message, event_date from beats
"""

_USB_IDS = ", ".join(str(i) for i in P.USB_EVENT_IDS)
USB_ALERTS_REPLAY_SQL = "with " + BEATS_CTE + f""",
u as (
  select host.name as host,
    case when epoch_us(ts) % 60000000 = 0 then epoch_us(ts) else epoch_us(ts) - epoch_us(ts) % 60000000 + 60000000 end
      as run
  from beats where event_id in ({_USB_IDS}) and host.name is not null
),
c as (select run, host, count(*) as n from u group by all),
r as (select *, row_number() over (partition by run order by n desc, host) as rk from c)
select host, {_q(P.USB_MESSAGE)} as message, {_from_us('run')} as ts, 'usb' as rule,
  sha256('usb|' || host || '|' || cast(run as varchar)) as alert_id
from r where rk <= 10
"""

USB_DEVICE_FIRST_SEEN_SQL = f"""
with d as (
  select host.name as host, regexp_extract(message, {_q(P.USB_DEVICE)}, 0) as device, ts from win_events
  where event_id in ({_USB_IDS}) and host.name is not null
)
select host, device, min(ts) as first_ts, max(ts) as last_ts, count(*) as events from d where device <> ''
group by all
"""

WINDOWS_EVENT_SUMMARY_SQL = f"""
select host.name as host, log_name, event_id, {_day('ts')} as day, count(*) as events,
  count(distinct record_number) as records, count(*) - count(distinct record_number) as resent
from win_events group by all
"""

INCIDENTS_CTE = """
chk as (select distinct ts, probe_id, host, port, is_up from probes where is_up is not null),
prev as (
  select *, lag(is_up) over (partition by host, port order by ts, probe_id) as prev_up from chk
),
trans as (select * from prev where is_up <> coalesce(prev_up, true)),
inc as (
  select *, lead(ts) over (partition by host, port order by ts, probe_id) as next_ts from trans
),
incidents as (
  select sha256('availability|' || host || '|' || cast(port as varchar) || '|' || cast(probe_id as varchar) || '|'
      || cast(epoch_us(ts) as varchar)) as alert_id,
    host, port, probe_id, ts, 'Host is unreachable.' as message, next_ts is not null as resolved,
    next_ts as resolved_time
  from inc where not is_up
)
"""

AVAILABILITY_HISTORY_SQL = "with " + INCIDENTS_CTE + "select * from incidents"

INCIDENT_DURATIONS_SQL = "with " + INCIDENTS_CTE + """
select host, port, probe_id, ts, resolved_time, (epoch_us(resolved_time) - epoch_us(ts)) / 1e6 as duration_s
from incidents
"""

MEAN_TIME_TO_RESOLVE_SQL = "with " + INCIDENTS_CTE + """
select host, port, count(*) as incidents, count(resolved_time) as resolved_incidents,
  avg((epoch_us(resolved_time) - epoch_us(ts)) / 1e6) as mean_resolve_s,
  max((epoch_us(resolved_time) - epoch_us(ts)) / 1e6) as max_resolve_s
from incidents group by host, port
"""

FLAPPING_SERVICES_SQL = "with " + INCIDENTS_CTE + f"""
select host, port, {_floor('ts', 3_600_000_000)} as hour, count(*) as incidents,
  coalesce(sum((epoch_us(resolved_time) - epoch_us(ts)) / 1e6), 0) as down_s
from incidents group by all having count(*) >= 3
"""

CONCURRENT_OUTAGES_SQL = "with " + INCIDENTS_CTE + f""",
b as (select epoch_us(min(ts)) // 60000000 as m0, epoch_us(max(ts)) // 60000000 as m1 from probes),
mins as (select unnest(range(m0, m1 + 1)) * 60000000 as m from b),
down as (
  select m, host, port from mins join incidents
    on epoch_us(incidents.ts) <= m and (resolved_time is null or epoch_us(resolved_time) > m)
)
select {_from_us('m')} as minute, count(distinct (host, port)) as services_down from down group by m
having count(distinct (host, port)) >= 2
"""

SERVICE_AVAILABILITY_DAILY_SQL = f"""
with c as (select distinct ts, probe_id, host, port, is_up from probes where is_up is not null)
select host, port, {_day('ts')} as day, count(*) as checks, count(*) filter (where is_up) as up_checks,
  (count(*) filter (where is_up)) / count(*) as availability
from c group by all
"""

LATEST_CTE = """
latest as (
  select unnest(arg_max(
    {'alert_id': alert_id, 'rule': rule, 'ts': ts, 'host': host, 'message': message, 'count': count,
     'connections': connections, 'port': port, 'resolved': resolved, 'resolved_time': resolved_time,
     'probe_id': probe_id, 'user': "user", 'tty': tty, 'pwd': pwd, 'sudo_user': sudo_user, 'command': command},
    (coalesce(resolved, false), coalesce(epoch_us(resolved_time), -9223372036854775807), epoch_us(ts), rule,
     host, message)))
  from alert_history group by alert_id
)
"""

INCIDENT_LATEST_VIEW_SQL = "with " + LATEST_CTE + "select * from latest"

OPEN_INCIDENTS_SQL = "with " + LATEST_CTE + """
select alert_id, host, port, probe_id, ts from latest where rule = 'availability' and resolved = false
"""

ALERT_COUNTS_DAILY_SQL = "with " + LATEST_CTE + f"""
select rule, {_day('ts')} as day, count(distinct alert_id) as alerts, count(distinct host) as hosts,
  count(*) filter (where rule = 'availability' and resolved = false) as still_open
from latest group by all
"""

HOST_DAILY_ROLLUP_SQL = "with " + RECORDS_CTE + f""",
sys as (
  select lower(host) as host, {_day('ts')} as day, 1 as syslog_rows,
    case when rhost is not null then 1 else 0 end as ssh_records,
    case when rhost is not null and authentication = 'failure' then 1 else 0 end as ssh_failures,
    case when program = 'sudo' and regexp_matches(rest, {_SUDO}) then 1 else 0 end as sudo_commands,
    0 as windows_events, 0 as usb_events
  from allrec
),
win as (
  select lower(host.name) as host, {_day('ts')} as day, 0, 0, 0, 0, 1,
    case when event_id in ({_USB_IDS}) then 1 else 0 end
  from win_events where host.name is not null
),
u as (select * from sys union all select * from win)
select host, day, sum(syslog_rows) as syslog_rows, sum(ssh_records) as ssh_records,
  sum(ssh_failures) as ssh_failures, sum(sudo_commands) as sudo_commands, sum(windows_events) as windows_events,
  sum(usb_events) as usb_events
from u group by all
having sum(syslog_rows) + sum(ssh_records) + sum(ssh_failures) + sum(sudo_commands) + sum(windows_events)
  + sum(usb_events) > 0
"""

_REFUSAL = _q(P.SUDO_REFUSAL)
SUDO_REFUSALS_SQL = "with " + HEADER_CTE + f""",
r as (
  select host, ts, regexp_extract(rest, {_REFUSAL}, 1) as "user", regexp_extract(rest, {_REFUSAL}, 2) as why,
    regexp_extract(rest, {_REFUSAL}, 5) as sudo_user, regexp_extract(rest, {_REFUSAL}, 6) as command
  from hn where program = 'sudo' and regexp_matches(rest, {_REFUSAL})
)
select host, "user", regexp_replace(why, '^[0-9]+ ', '') as reason, count(*) as refusals,
  sum(coalesce(try_cast(nullif(regexp_extract(why, '^([0-9]+) ', 1), '') as bigint), 1)) as attempts,
  count(distinct sudo_user) as targets, count(distinct command) as commands, min(ts) as first_ts, max(ts) as last_ts
from r group by all
"""

WINDOWS_FAILED_LOGONS_SQL = f"""
with f as (
  select host.name as host, nullif(regexp_extract(message, {_q(P.FAILED_LOGON_ACCOUNT)}, 1), '') as account,
    nullif(regexp_extract(message, {_q(P.FAILED_LOGON_SOURCE)}, 1), '') as source, {_day('ts')} as day,
    log_name, record_number, ts
  from win_events where event_id = {P.FAILED_LOGON_EVENT_ID} and message is not null
)
select host, account, source, day, count(distinct (log_name, record_number)) as failures, min(ts) as first_ts,
  max(ts) as last_ts
from f group by all
"""

CROSS_PLATFORM_BRUTE_FORCE_SQL = "with " + RECORDS_CTE + f""",
s as (
  select rhost as address, {_floor('ts', 3_600_000_000)} as hour, count(*) as ssh_failures,
    count(distinct host) as ssh_hosts
  from records where authentication = 'failure' and rhost <> '' group by all
),
w as (
  select nullif(regexp_extract(message, {_q(P.FAILED_LOGON_SOURCE)}, 1), '') as address,
    {_floor('ts', 3_600_000_000)} as hour, lower(host.name) as host_name, log_name, record_number
  from win_events where event_id = {P.FAILED_LOGON_EVENT_ID} and message is not null
),
wa as (
  select address, hour, count(distinct (host_name, log_name, record_number)) as windows_failures,
    count(distinct host_name) as windows_hosts
  from w where address is not null group by all
)
select * from s join wa using (address, hour)
"""


_SSH_REPLAY_RUNS = """runs as (select host, rhost, unnest([first_run, first_run + 300000000]) as run from ticks),"""
_SSH_SINGLE_RUN = """tick as (
  select case when m % 300000000 = 0 then m else m - m % 300000000 + 300000000 end as run
  from (select max(epoch_us(ts)) as m from raw_syslog)
),
runs as (
  select host, rhost, tick.run from counted, tick
  where epoch_us(ts) > tick.run - 600000000 and epoch_us(ts) <= tick.run
),"""
assert _SSH_REPLAY_RUNS in SSH_RUNS_CTE
SSH_ALERTS_RUN_SQL = "with " + SSH_RUNS_CTE.replace(_SSH_REPLAY_RUNS, _SSH_SINGLE_RUN) + """
select host, count, connections, message, ts, rule, alert_id from ssh_alerts
"""

USB_ALERTS_RUN_SQL = "with " + BEATS_CTE + f""",
tick as (
  select case when m % 60000000 = 0 then m else m - m % 60000000 + 60000000 end as run
  from (select max(epoch_us(ts)) as m from win_events)
),
c as (
  select tick.run, host.name as host, count(*) as n from beats, tick
  where event_id in ({_USB_IDS}) and host.name is not null
    and epoch_us(ts) > tick.run - 60000000 and epoch_us(ts) <= tick.run
  group by all
),
r as (select *, row_number() over (partition by run order by n desc, host) as rk from c)
select host, {_q(P.USB_MESSAGE)} as message, {_from_us('run')} as ts, 'usb' as rule,
  sha256('usb|' || host || '|' || cast(run as varchar)) as alert_id
from r where rk <= 10
"""

AVAILABILITY_STEP_SQL = "with " + LATEST_CTE + """,
rs as (select max(epoch_us(ts)) - max(epoch_us(ts)) % 60000000 as s from probes),
rc as (
  select host, port, unnest(arg_max({'is_up': is_up, 'ts': ts, 'probe_id': probe_id}, (epoch_us(ts), probe_id)))
  from probes, rs
  where is_up is not null and epoch_us(ts) >= rs.s and epoch_us(ts) < rs.s + 60000000
  group by host, port
),
op as (
  select host, port, arg_min({'alert_id': alert_id, 'ts': ts, 'message': message, 'probe_id': probe_id},
                             (epoch_us(ts), alert_id)) as o
  from latest where rule = 'availability' and resolved = false group by host, port
),
j as (select rc.*, op.o from rc left join op using (host, port))
select sha256('availability|' || host || '|' || cast(port as varchar) || '|' || cast(probe_id as varchar) || '|'
         || cast(epoch_us(ts) as varchar)) as alert_id,
  host, port, probe_id, ts, 'Host is unreachable.' as message, false as resolved,
  cast(null as timestamptz) as resolved_time, 'open' as change
from j where not is_up and o is null
union all
select o.alert_id, host, port, o.probe_id, o.ts, o.message, true, ts, 'resolve'
from j where is_up and o is not null
"""

_SUDO_PART = SUDO_CTE[len(HEADER_CTE):]
_NULL_ALERT = {
    "count": "cast(null as bigint)", "connections": "cast(null as struct(rhost varchar, count bigint)[])",
    "port": "cast(null as integer)", "resolved": "cast(null as boolean)",
    "resolved_time": "cast(null as timestamptz)", "probe_id": "cast(null as bigint)",
    "user": "cast(null as varchar)", "tty": "cast(null as varchar)", "pwd": "cast(null as varchar)",
    "sudo_user": "cast(null as varchar)", "command": "cast(null as varchar)",
}


def _feed_select(source: str, given: dict[str, str]) -> str:
    cols = ["rule", "alert_id", "ts", "host", "message", "count", "connections", "port", "resolved",
            "resolved_time", "probe_id", "user", "tty", "pwd", "sudo_user", "command"]
    exprs = [f'{given.get(c, _NULL_ALERT.get(c, c))} as "{c}"' for c in cols]
    return "select " + ", ".join(exprs) + " from " + source


SECURITY_FEED_SQL = "with " + SSH_RUNS_CTE + _SUDO_PART + "," + BEATS_CTE + f""",
usb_c as (
  select case when epoch_us(ts) % 60000000 = 0 then epoch_us(ts)
              else epoch_us(ts) - epoch_us(ts) % 60000000 + 60000000 end as run, host.name as host
  from beats where event_id in ({_USB_IDS}) and host.name is not null
),
usb_n as (select run, host, count(*) as n from usb_c group by all),
usb_alerts as (
  select host, run, row_number() over (partition by run order by n desc, host) as rk from usb_n
),
""" + INCIDENTS_CTE + "\n" + " union all ".join([
    _feed_select("sudo_fields", {
        "rule": "'sudo'",
        "alert_id": "sha256('sudo|' || host || '|' || cast(epoch_us(ts) as varchar) || '|' || message)",
        "user": '"user"', "tty": "tty", "pwd": "pwd", "sudo_user": "sudo_user", "command": "command"}),
    _feed_select("ssh_alerts", {"rule": "'ssh'", "count": "count", "connections": "connections"}),
    _feed_select("usb_alerts where rk <= 10", {
        "rule": "'usb'", "alert_id": "sha256('usb|' || host || '|' || cast(run as varchar))",
        "ts": _from_us("run"), "message": _q(P.USB_MESSAGE)}),
    _feed_select("incidents", {"rule": "'availability'", "port": "port", "resolved": "resolved",
                               "resolved_time": "resolved_time", "probe_id": "probe_id"}),
])

WRITE_ALERTS_IDEMPOTENT_SQL = ("with feed as (" + SECURITY_FEED_SQL + ")\n"
                               "select distinct on (alert_id) * from feed "
                               "where alert_id not in (select alert_id from alert_history)")

APPLY_INCIDENT_UPDATES_SQL = ("with " + LATEST_CTE + ", st as (" + AVAILABILITY_STEP_SQL + ")\n"
                              "select alert_id, host, port, probe_id, ts, message, resolved, resolved_time "
                              "from latest where rule = 'availability' and alert_id not in (select alert_id from st) "
                              "union all select alert_id, host, port, probe_id, ts, message, resolved, resolved_time "
                              "from st")

WINDOWS_SHIPPING_DELAY_SQL = """
WITH seen AS (SELECT DISTINCT lower(host.name) AS host, ts, log_name, record_number, event_id FROM win_events),
arrived AS (SELECT ts, log_name, record_number, min(received_at) AS received_at FROM win_arrivals GROUP BY ALL),
rows AS (
  SELECT host, event_id, ts, received_at, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay
  FROM seen JOIN arrived USING (ts, log_name, record_number) WHERE received_at IS NOT NULL)
SELECT host, CAST(ts AS DATE) AS day, count(*) AS events, median(delay) AS median_delay_s, max(delay) AS max_delay_s,
  count(*) FILTER (event_id IN (2003, 2004, 2006, 2010, 2100, 2101, 2105, 2106) AND epoch_us(received_at) > ceil(epoch_us(ts) / 6e7) * 60000000) AS missed_usb
FROM rows GROUP BY ALL
"""

SUDO_AFTER_BREAK_IN_SQL = f"""
SELECT s.host, l.ts AS login_ts, l.rhost, l."user" AS login_user, s.ts, s.message, s."user", s.sudo_user, s.command
FROM (SELECT DISTINCT ts, host, rhost, "user" FROM ({SUCCESS_AFTER_FAILURES_SQL.strip()}) x) l
JOIN (SELECT DISTINCT ts, host, message, "user", sudo_user, command FROM ({PARSE_SUDO_FIELDS_SQL.strip()}) y) s
  ON s.host = l.host AND s.ts > l.ts AND s.ts <= l.ts + INTERVAL 60 MINUTE
"""

# Query name -> reference SQL.
ORACLE_SQL = {
    "windows_shipping_delay": WINDOWS_SHIPPING_DELAY_SQL,
    "sudo_after_break_in": SUDO_AFTER_BREAK_IN_SQL,
    "ingest_syslog": INGEST_SYSLOG_SQL,
    "sshd_connection_records": SSHD_CONNECTION_RECORDS_SQL,
    "parse_sudo_fields": PARSE_SUDO_FIELDS_SQL,
    "sudo_audit": SUDO_AUDIT_SQL,
    "noise_sink": NOISE_SINK_SQL,
    "raw_input_validation": RAW_INPUT_VALIDATION_SQL,
    "route_by_priority": ROUTE_BY_PRIORITY_SQL,
    "facility_severity_counts": FACILITY_SEVERITY_COUNTS_SQL,
    "duplicate_lines": DUPLICATE_LINES_SQL,
    "host_identity_map": HOST_IDENTITY_MAP_SQL,
    "unparsable_hosts": UNPARSABLE_HOSTS_SQL,
    "log_volume_hourly": LOG_VOLUME_HOURLY_SQL,
    "clock_skew_by_host": CLOCK_SKEW_BY_HOST_SQL,
    "host_volume_anomaly": HOST_VOLUME_ANOMALY_SQL,
    "ssh_alerts_replay": SSH_ALERTS_REPLAY_SQL,
    "ssh_alert_episodes": SSH_ALERT_EPISODES_SQL,
    "failed_logins_by_user": FAILED_LOGINS_BY_USER_SQL,
    "top_source_addresses": TOP_SOURCE_ADDRESSES_SQL,
    "distinct_sources_per_host": DISTINCT_SOURCES_PER_HOST_SQL,
    "invalid_user_names": INVALID_USER_NAMES_SQL,
    "accepted_login_inventory": ACCEPTED_LOGIN_INVENTORY_SQL,
    "new_source_for_user": NEW_SOURCE_FOR_USER_SQL,
    "success_after_failures": SUCCESS_AFTER_FAILURES_SQL,
    "ssh_attempt_sessions": SSH_ATTEMPT_SESSIONS_SQL,
    "source_profile_daily": SOURCE_PROFILE_DAILY_SQL,
    "ingest_windows_events": INGEST_WINDOWS_EVENTS_SQL,
    "usb_alerts_replay": USB_ALERTS_REPLAY_SQL,
    "usb_device_first_seen": USB_DEVICE_FIRST_SEEN_SQL,
    "windows_event_summary": WINDOWS_EVENT_SUMMARY_SQL,
    "availability_history": AVAILABILITY_HISTORY_SQL,
    "incident_durations": INCIDENT_DURATIONS_SQL,
    "mean_time_to_resolve": MEAN_TIME_TO_RESOLVE_SQL,
    "flapping_services": FLAPPING_SERVICES_SQL,
    "concurrent_outages": CONCURRENT_OUTAGES_SQL,
    "service_availability_daily": SERVICE_AVAILABILITY_DAILY_SQL,
    "incident_latest_view": INCIDENT_LATEST_VIEW_SQL,
    "open_incidents": OPEN_INCIDENTS_SQL,
    "alert_counts_daily": ALERT_COUNTS_DAILY_SQL,
    "host_daily_rollup": HOST_DAILY_ROLLUP_SQL,
    "sudo_refusals": SUDO_REFUSALS_SQL,
    "windows_failed_logons": WINDOWS_FAILED_LOGONS_SQL,
    "cross_platform_brute_force": CROSS_PLATFORM_BRUTE_FORCE_SQL,
    "ssh_alerts_run": SSH_ALERTS_RUN_SQL,
    "usb_alerts_run": USB_ALERTS_RUN_SQL,
    "availability_step": AVAILABILITY_STEP_SQL,
    "security_feed": SECURITY_FEED_SQL,
    "write_alerts_idempotent": WRITE_ALERTS_IDEMPOTENT_SQL,
    "apply_incident_updates": APPLY_INCIDENT_UPDATES_SQL,
}
