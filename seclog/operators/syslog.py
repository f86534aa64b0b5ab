"""Syslog normalisation: header, noise, routing and the sshd and sudo fields.

Every function is a narrow transformation (no shuffle). Parsing happens in layers -
header, sshd envelope, branch - and each layer evaluates its regular expression once
per row, behind a Generate node so that later filters cannot duplicate it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclog.functions import patterns as P
from seclog.functions.timecols import utc_day
from seclog.operators.common import after_first, contains_any, extract, first_marker, with_parsed


# ---------------------------------------------------------------------------
# Header
# ---------------------------------------------------------------------------

def parse_header(raw: DataFrame, message: str = "message") -> DataFrame:
    """Split ``<PRI>Mmm dd hh:mm:ss HOST PROGRAM`` from the rest of the line.

    Adds ``syslog5424_pri, date, host_name, program, rest, header_ok`` and ``host``
    (the captured name, else the sender address). The header regex runs once: its
    match is the header text, and the parts are cut out of it with string functions.
    ``rest`` ends at the first line break.
    Without a match the parts are NULL and ``rest`` is the whole message.
    """
    df = with_parsed(raw, _hdr=F.nullif(F.regexp_extract(F.col(message), P.HEADER_PREFIX, 0), F.lit("")))
    hdr = F.col("_hdr")
    after_gt = F.substr(hdr, F.instr(hdr, ">") + F.lit(1))
    program = F.substring_index(hdr, " ", -1)
    host_name = F.substring_index(F.substring_index(hdr, " ", -2), " ", 1)
    date = F.substr(after_gt, F.lit(1), F.length(after_gt) - F.length(host_name) - F.length(program) - F.lit(2))
    rest = F.when(hdr.isNull(), F.col(message)).otherwise(F.substring_index(
        F.substr(F.col(message), F.instr(F.col(message), hdr) + F.length(hdr)), "\n", 1))
    return (df.withColumns({
        "syslog5424_pri": F.substring_index(hdr, ">", 1).try_cast("int"),
        "date": date,
        "host_name": host_name,
        "program": program,
        "rest": rest,
        "header_ok": hdr.isNotNull(),
    })
        .withColumn("host", F.coalesce(F.col("host_name"), F.col("sender_ip")))
        .drop("_hdr"))


def sshd_body(rest: Column | None = None) -> Column:
    """Text after the first ']: ' of an sshd line's rest; NULL without one."""
    return after_first(F.col("rest") if rest is None else rest, P.ENVELOPE_MARK)


def noise_marker(program: str = "program", rest: str = "rest") -> Column:
    """The marker that makes a row noise, or NULL.

    sshd rows whose body has 'more authentication failures' or 'check pass:' (the PAM
    text is 'check pass;', so those lines are kept), and sudo rows whose rest has
    'session' anywhere - including real commands such as ``tmux new-session``.
    """
    prog = F.col(program)
    body = sshd_body(F.col(rest))
    sshd = (prog == "sshd") & body.isNotNull() & contains_any(body, P.SSHD_NOISE_MARKERS)
    sudo = (prog == "sudo") & contains_any(F.col(rest), P.SUDO_NOISE_MARKERS)
    return (F.when(sshd, first_marker(body, P.SSHD_NOISE_MARKERS))
            .when(sudo, first_marker(F.col(rest), P.SUDO_NOISE_MARKERS)))


def with_noise(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("noise_marker", noise_marker())


def stored_syslog(raw: DataFrame) -> DataFrame:
    """Rows that reach the ``syslog`` table: parsed, noise dropped, one row per line."""
    return with_noise(parse_header(raw)).filter(F.col("noise_marker").isNull()).drop("noise_marker")


def ingest_rows(raw: DataFrame) -> DataFrame:
    """Routed rows: every kept line goes to 'syslog'; sudo lines also go to 'siem'."""
    dest = F.when(F.col("program") == "sudo", F.array(F.lit("syslog"), F.lit("siem"))).otherwise(
        F.array(F.lit("syslog")))
    return (stored_syslog(raw)
            .withColumn("destination", F.explode(dest))
            .withColumn("event_date", utc_day("ts")))


def noise_rows(raw: DataFrame) -> DataFrame:
    """The lines discarded as noise, with the marker that discarded them."""
    return (with_noise(parse_header(raw)).filter(F.col("noise_marker").isNotNull())
            .select("ts", "sender_ip", "host", "program", "message", F.col("noise_marker").alias("marker")))


# ---------------------------------------------------------------------------
# sshd connection records
# ---------------------------------------------------------------------------

def with_record_fields(stored: DataFrame) -> DataFrame:
    """Add ``rhost, user, authentication`` of sshd connection records; NULL on other rows.

    The first guard the body contains picks the branch; a failed pattern leaves NULL
    captures. ``input_userauth_request`` lines have no address and get ``rhost = ''``.
    Public-key logins are not parsed.
    """
    is_env = (F.col("program") == "sshd") & (F.instr(F.col("rest"), P.ENVELOPE_MARK) > 0)
    body = F.col("_body")
    df = stored.withColumn("_body", F.when(is_env, sshd_body()))
    pam = body.contains(P.GUARD_PAM)
    failed = body.contains(P.GUARD_FAILED)
    invalid = body.contains(P.GUARD_INVALID_USER)
    accepted = body.contains(P.GUARD_ACCEPTED)
    closed = body.contains(P.GUARD_CLOSED)
    failed_invalid = body.contains(P.GUARD_FAILED_INVALID)
    rhost = (F.when(pam, extract(body, P.PAM_AUTH, 7))
             .when(failed & failed_invalid, extract(body, P.FAILED_INVALID_USER, 2))
             .when(failed, extract(body, P.FAILED_PASSWORD, 2))
             .when(invalid, F.lit(""))
             .when(accepted, extract(body, P.ACCEPTED_PASSWORD, 2))
             .when(closed, extract(body, P.CONNECTION_CLOSED, 2)))
    auth = (F.when(pam, extract(body, P.PAM_AUTH, 1))
            .when(failed | invalid, F.lit("failure"))
            .when(accepted, F.lit("successful")))
    df = with_parsed(df, rhost=rhost, authentication=auth)
    is_rec = F.col("rhost").isNotNull()
    user = (F.when(is_rec & pam, F.coalesce(extract(body, P.PAM_AUTH_USER, 8), F.lit("")))
            .when(is_rec & failed & failed_invalid, extract(body, P.FAILED_INVALID_USER, 1))
            .when(is_rec & failed, extract(body, P.FAILED_PASSWORD, 1))
            .when(is_rec & invalid, extract(body, P.INVALID_USER, 1))
            .when(is_rec & accepted, extract(body, P.ACCEPTED_PASSWORD, 1)))
    return df.withColumn("user", user).withColumn(
        "authentication", F.when(is_rec, F.col("authentication"))).drop("_body")


def connection_records(stored: DataFrame) -> DataFrame:
    """Remote address, user and outcome of every stored sshd line that names one.

    ``stored`` are rows of the ``syslog`` table; this is the input of every SSH rule.
    """
    return with_record_fields(stored).filter(F.col("rhost").isNotNull())


RECORD_COLUMNS = ["ts", "host", "rhost", "user", "authentication", "message"]


# ---------------------------------------------------------------------------
# sudo
# ---------------------------------------------------------------------------

def sudo_fields(siem_rows: DataFrame) -> DataFrame:
    """Who ran which command, where and as whom, from sudo lines.

    Only names padded to exactly three spaces match (sudo pads names to eight columns),
    so longer and shorter names stay unparsed: a known blind spot, widened by passing
    another pattern to :func:`sudo_fields_with`.
    """
    return sudo_fields_with(siem_rows, P.SUDO_COMMAND)


def sudo_fields_with(rows: DataFrame, pattern: str) -> DataFrame:
    rest = F.col("rest")
    df = with_parsed(rows, user=extract(rest, pattern, 1))
    parsed = F.col("user").isNotNull()
    return df.withColumns({
        "tty": F.when(parsed, F.regexp_extract(rest, pattern, 2)),
        "pwd": F.when(parsed, F.regexp_extract(rest, pattern, 3)),
        "sudo_user": F.when(parsed, F.regexp_extract(rest, pattern, 4)),
        "command": F.when(parsed, F.regexp_extract(rest, pattern, 5)),
        "parsed": parsed,
    })


SUDO_COLUMNS = ["ts", "host", "message", "user", "tty", "pwd", "sudo_user", "command", "parsed"]


def sudo_rows(raw: DataFrame) -> DataFrame:
    """Stored sudo lines (those routed to the security feed) with their parsed fields."""
    stored = stored_syslog(raw).filter(F.col("program") == "sudo")
    return sudo_fields(stored)


# ---------------------------------------------------------------------------
# Full normalisation (all fields, labels, padding, noise marks and failure tags)
# ---------------------------------------------------------------------------

NORMALIZED_COLUMNS = [
    "ts", "type", "sender_ip", "message", "syslog5424_pri", "date", "host", "program", "header_ok", "pid",
    "section", "authentication", "logname", "uid", "euid", "tty", "ruser", "rhost", "user",
    "port", "connection", "pwd", "sudo_user", "command", "branch", "tags",
]


def _branch(body: Column) -> Column:
    """Name of the sshd branch the body enters (first guard in file order), or NULL."""
    return (F.when(body.contains(P.GUARD_PAM) & body.contains(P.GUARD_PAM_USER), F.lit("pam_user"))
            .when(body.contains(P.GUARD_PAM), F.lit("pam"))
            .when(body.contains(P.GUARD_FAILED) & body.contains(P.GUARD_FAILED_INVALID),
                  F.lit("failed_invalid_user"))
            .when(body.contains(P.GUARD_FAILED), F.lit("failed_password"))
            .when(body.contains(P.GUARD_INVALID_USER), F.lit("invalid_user"))
            .when(body.contains(P.GUARD_ACCEPTED), F.lit("accepted"))
            .when(body.contains(P.GUARD_CLOSED), F.lit("closed")))


_BRANCH_PATTERN = {
    "pam_user": P.PAM_AUTH_USER,
    "pam": P.PAM_AUTH,
    "failed_invalid_user": P.FAILED_INVALID_USER,
    "failed_password": P.FAILED_PASSWORD,
    "invalid_user": P.INVALID_USER,
    "accepted": P.ACCEPTED_PASSWORD,
    "closed": P.CONNECTION_CLOSED,
}


def normalize(raw: DataFrame) -> DataFrame:
    """Every received line with header, sshd and sudo fields, as the log pipeline stores them.

    Nothing is dropped: noise rows get ``type = 'throwaway'``. Branch labels (``section``,
    ``authentication``) are set whenever a guard holds, even if its pattern fails; padded
    fields are ``''`` (NULL in the numeric ``uid``, ``euid`` and ``port``); a line whose
    guard holds but whose pattern fails is tagged ``_grokparsefailure``. ``branch`` names
    the sshd branch (or 'sudo') the line entered.
    """
    df = with_noise(parse_header(raw))
    is_sshd = F.col("program") == "sshd"
    is_sudo = F.col("program") == "sudo"
    rest = F.col("rest")
    env_ok = is_sshd & (F.instr(rest, P.ENVELOPE_MARK) > 0)
    df = df.withColumns({
        "_body": F.when(env_ok, sshd_body()),
        "pid": F.when(env_ok, F.nullif(F.regexp_extract(rest, P.SSHD_ENVELOPE, 1), F.lit("")).try_cast("int")),
    })
    body = F.col("_body")
    df = df.withColumn("branch", F.when(is_sudo, F.lit("sudo")).otherwise(_branch(body)))
    br = F.col("branch")
    ok = None
    for name, pat in _BRANCH_PATTERN.items():
        test = F.when(br == name, body.rlike(pat))
        ok = test if ok is None else F.coalesce(ok, test)
    df = with_parsed(df, _ok=F.when(br == "sudo", rest.rlike(P.SUDO_COMMAND)).otherwise(ok))
    okc = F.col("_ok")

    def cap(name: str, pattern: str, group: int) -> Column:
        return F.when((br == name) & okc, F.nullif(F.regexp_extract(body, pattern, group), F.lit("")))

    def sudo_cap(group: int) -> Column:
        return F.when((br == "sudo") & okc, F.regexp_extract(rest, P.SUDO_COMMAND, group))

    pam_like = br.isin("pam_user", "pam")
    auth_branch = br.isin("pam_user", "pam", "failed_invalid_user", "failed_password", "invalid_user", "accepted")
    pad_names = br.isin("failed_invalid_user", "failed_password", "invalid_user", "accepted")

    def pam_cap(group: int) -> Column:
        return F.coalesce(cap("pam_user", P.PAM_AUTH_USER, group), cap("pam", P.PAM_AUTH, group))

    out = df.withColumns({
        "section": F.when(auth_branch, F.lit("auth-log")),
        "authentication": (F.when(pam_like, pam_cap(1))
                           .when(br.isin("failed_invalid_user", "failed_password", "invalid_user"),
                                 F.lit("failure"))
                           .when(br == "accepted", F.lit("successful"))),
        "logname": F.when(pam_like, pam_cap(2)).when(pad_names, F.lit("")),
        "uid": F.when(pam_like, pam_cap(3).try_cast("int")),
        "euid": F.when(pam_like, pam_cap(4).try_cast("int")),
        "tty": (F.when(pam_like, pam_cap(5)).when(pad_names, F.lit("")).when(br == "sudo", sudo_cap(2))),
        "ruser": F.when(pam_like, pam_cap(6)).when(pad_names, F.lit("")),
        "rhost": (F.when(pam_like, pam_cap(7))
                  .when(br == "failed_invalid_user", cap("failed_invalid_user", P.FAILED_INVALID_USER, 2))
                  .when(br == "failed_password", cap("failed_password", P.FAILED_PASSWORD, 2))
                  .when(br == "invalid_user", F.lit(""))
                  .when(br == "accepted", cap("accepted", P.ACCEPTED_PASSWORD, 2))
                  .when(br == "closed", cap("closed", P.CONNECTION_CLOSED, 2))),
        "user": (F.when(br == "pam_user", cap("pam_user", P.PAM_AUTH_USER, 8))
                 .when(br == "pam", F.lit(""))
                 .when(br == "failed_invalid_user", cap("failed_invalid_user", P.FAILED_INVALID_USER, 1))
                 .when(br == "failed_password", cap("failed_password", P.FAILED_PASSWORD, 1))
                 .when(br == "invalid_user", cap("invalid_user", P.INVALID_USER, 1))
                 .when(br == "accepted", cap("accepted", P.ACCEPTED_PASSWORD, 1))
                 .when(br == "sudo", F.nullif(sudo_cap(1), F.lit("")))),
        "port": (F.when(br == "failed_invalid_user", cap("failed_invalid_user", P.FAILED_INVALID_USER, 3))
                 .when(br == "failed_password", cap("failed_password", P.FAILED_PASSWORD, 3))
                 .when(br == "accepted", cap("accepted", P.ACCEPTED_PASSWORD, 3))
                 .when(br == "closed", cap("closed", P.CONNECTION_CLOSED, 3))).try_cast("int"),
        "connection": cap("closed", P.CONNECTION_CLOSED, 1),
        "pwd": sudo_cap(3),
        "sudo_user": sudo_cap(4),
        "command": sudo_cap(5),
        "type": F.when(F.col("noise_marker").isNotNull(), F.lit("throwaway")).otherwise(F.col("type")),
    })
    failed_tag = (~F.col("header_ok")) | (is_sshd & ~env_ok) | (br.isNotNull() & ~okc)
    out = out.withColumn("tags", F.when(failed_tag, F.array(F.lit(P.PARSE_FAILURE_TAG)))
                         .otherwise(F.array().cast("array<string>")))
    return out.select(*NORMALIZED_COLUMNS)


def parse_failures(raw: DataFrame) -> DataFrame:
    """Lines whose guard matched but whose pattern failed, with the stage that failed.

    Stages: 'header' (no syslog header; host is the sender address), 'sshd_envelope'
    (sshd line without ']: '), an sshd branch name, or 'sudo'.
    """
    n = normalize(raw)
    failed = F.array_contains(F.col("tags"), P.PARSE_FAILURE_TAG)
    stage = (F.when(~F.col("header_ok"), F.lit("header"))
             .when((F.col("program") == "sshd") & F.col("branch").isNull(), F.lit("sshd_envelope"))
             .otherwise(F.col("branch")))
    return n.filter(failed).withColumn("stage", stage)


def parse_failure_report(raw: DataFrame) -> DataFrame:
    """Parse failures per host, program and stage: formats the parser misses. Noise is left out."""
    return (parse_failures(raw).filter(F.col("type") != "throwaway")
            .groupBy("host", "program", "stage")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.min("message").alias("example")))


# ---------------------------------------------------------------------------
# Priority routing and input checks
# ---------------------------------------------------------------------------

def with_priority(parsed: DataFrame) -> DataFrame:
    pri = F.col("syslog5424_pri")
    return parsed.withColumns({
        "facility": F.floor(pri / F.lit(8)).cast("int"),
        "severity": F.pmod(pri, F.lit(8)).cast("int"),
    })


def _priority_routes() -> list[tuple[str, Column]]:
    """Standard log files and the facility/severity test that selects each (rsyslog defaults)."""
    f, s = F.col("facility"), F.col("severity")
    return [
        ("auth", f.isin(4, 10)),
        ("syslog", ~f.isin(4, 10)),
        ("kern", f == 0),
        ("mail", f == 2),
        ("mail.err", (f == 2) & (s <= 3)),
        ("news.crit", (f == 7) & (s <= 2)),
        ("news.err", (f == 7) & (s <= 3)),
        ("news.notice", (f == 7) & (s <= 5)),
        ("emerg", s == 0),
        ("console", f.isin(2, 3) | ((f == 7) & (s <= 3)) | (s >= 4)),
        ("forward", F.lit(True)),
    ]


def route_by_priority(raw: DataFrame, routes: list[tuple[str, Column]] | None = None) -> DataFrame:
    """One row per (line, log file) whose test holds; a line without header goes to 'forward' only."""
    df = with_priority(parse_header(raw))
    logs = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in (routes or _priority_routes())]))
    return df.select("ts", "sender_ip", "message", "facility", "severity", F.explode(logs).alias("log"))


def quarantine(raw: DataFrame) -> DataFrame:
    """A side copy of lines without a usable header, with the reason."""
    df = parse_header(raw).filter(~F.col("header_ok"))
    msg = F.col("message")
    reason = (F.when(msg.isNull(), F.lit("null"))
              .when(msg.rlike(r"^\s*$"), F.lit("blank"))
              .otherwise(F.lit("no_header")))
    return df.select("ts", "sender_ip", "message", reason.alias("reason"),
                     F.octet_length(msg).cast("int").alias("bytes"))


def sudo_refusals(raw: DataFrame) -> DataFrame:
    """Refused sudo attempts per host, user and refusal, whatever the name padding.

    ``reason`` is the logged refusal without its leading count ('incorrect password
    attempts', 'user NOT in sudoers', ...); ``attempts`` adds up those counts (1 when the
    line has none); ``targets`` and ``commands`` count the distinct target users and
    commands asked for. Refused commands that contain ``session`` count too, although
    other reports drop such lines as noise.
    """
    rest = F.col("rest")
    rows = with_parsed(parse_header(raw).filter(F.col("program") == "sudo"),
                       user=extract(rest, P.SUDO_REFUSAL, 1))
    rows = rows.filter(F.col("user").isNotNull()).withColumns({
        "_why": F.regexp_extract(rest, P.SUDO_REFUSAL, 2),
        "sudo_user": F.regexp_extract(rest, P.SUDO_REFUSAL, 5),
        "command": F.regexp_extract(rest, P.SUDO_REFUSAL, 6),
    })
    n = F.regexp_extract(F.col("_why"), r"^([0-9]+) ", 1)
    rows = rows.withColumns({
        "reason": F.regexp_replace(F.col("_why"), r"^[0-9]+ ", ""),
        "_n": F.when(n == "", F.lit(1)).otherwise(n.try_cast("long")),
    })
    return rows.groupBy("host", "user", "reason").agg(
        F.count(F.lit(1)).alias("refusals"),
        F.sum("_n").cast("long").alias("attempts"),
        F.count_distinct("sudo_user").alias("targets"),
        F.count_distinct("command").alias("commands"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
