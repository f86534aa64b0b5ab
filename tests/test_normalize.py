"""Header parsing, sshd and sudo branches, noise and routing on golden log lines.

The log lines below are made up for the tests; they cover every branch, guard and
near miss of the parser (runs of spaces matter).
"""

from __future__ import annotations

from pyspark.sql import functions as F

from seclog.operators import syslog as SL
from tests.helpers import raw_lines

S = "<38>Jan  1 00:00:01 srv1 sshd[101]: "
U = "<85>Jan  1 00:00:01 srv1 sudo"
A = "pam_unix(sshd:auth): authentication failure; logname= uid=0 euid=0 tty=ssh ruser= rhost="

GOLDEN = [
    S + A + "192.0.2.7  user=root",                                                      # 1
    S + A + "192.0.2.7",                                                                 # 2
    S + "Failed password for invalid user admin from 192.0.2.7 port 4022 ssh2",          # 3
    S + "Failed password for root from 192.0.2.7 port 4022 ssh2",                        # 4
    S + "input_userauth_request: invalid user admin [preauth]",                          # 5
    S + "Accepted password for deploy from 2001:db8::7 port 4022 ssh2",                  # 6
    S + "Connection closed by 192.0.2.7 port 4022 [preauth]",                            # 7
    S + "PAM 2 more authentication failures; logname= uid=0 euid=0 tty=ssh ruser= rhost=192.0.2.7",  # 8
    S + "pam_unix(sshd:auth): check pass: user unknown",                                 # 9
    S + "pam_unix(sshd:auth): check pass; user unknown",                                 # 10
    S + A + "gw.example.org  user=root",                                                 # 11
    S + "Connection closed by 192.0.2.7 port 4022",                                      # 12
    S + "Accepted publickey for deploy from 192.0.2.7 port 4022 ssh2",                   # 13
    S + "message repeated 3 times: [ Failed password for root from 192.0.2.7 port 4022 ssh2]",  # 14
    S + "Failed password for root from 192.0.2.999 port 4022 ssh2",                      # 15
    "<38>Jan  1 00:00:01 srv1 sshd: Failed password for root from 192.0.2.7 port 4022 ssh2",  # 16
    U + ":   deploy : TTY=pts/0 ; PWD=/srv ; USER=root ; COMMAND=/bin/ls -l",            # 17
    U + ":      bob : TTY=pts/0 ; PWD=/srv ; USER=root ; COMMAND=/bin/ls",               # 18
    U + ": pam_unix(sudo:session): session opened for user root by deploy(uid=0)",       # 19
    U + ":   deploy : TTY=pts/0 ; PWD=/srv ; USER=root ; COMMAND=/usr/bin/tmux new-session",  # 20
    "<30>Jan  1 00:00:01 srv1 systemd-logind[7]: New seat seat0.",                       # 21
    "<38>Jan  1 00:00:01 web-01 sshd[101]: Failed password for root from 192.0.2.7 port 4022 ssh2",  # 22
    "not a syslog line",                                                                 # 23
]


def _by_line(df):
    return {r["message"]: r.asDict() for r in df.collect()}


def test_header_fields(spark):
    df = SL.parse_header(raw_lines(spark, GOLDEN + [None, "", "   "]))
    rows = {r["message"]: r for r in df.collect() if r["message"] is not None}
    r = rows[GOLDEN[0]]
    assert (r["syslog5424_pri"], r["date"], r["host"], r["program"]) == (38, "Jan  1 00:00:01", "srv1", "sshd")
    assert r["rest"] == "[101]: " + A + "192.0.2.7  user=root"
    assert rows[GOLDEN[20]]["program"] == "systemd"
    for i in (21, 22):  # host with '-' and a line without header fall back to the sender
        assert rows[GOLDEN[i]]["header_ok"] is False
        assert rows[GOLDEN[i]]["host"] == "192.0.2.1"
        assert rows[GOLDEN[i]]["program"] is None
    nulls = [r for r in df.collect() if r["message"] is None]
    assert nulls[0]["header_ok"] is False and nulls[0]["rest"] is None


def test_noise_and_routing(spark):
    rows = SL.ingest_rows(raw_lines(spark, GOLDEN)).collect()
    dest = {}
    for r in rows:
        dest.setdefault(r["message"], []).append(r["destination"])
    dropped = {8, 9, 19, 20}
    for i, line in enumerate(GOLDEN, start=1):
        if i in dropped:
            assert line not in dest, i
        elif i in (17, 18):
            assert sorted(dest[line]) == ["siem", "syslog"], i
        else:
            assert dest[line] == ["syslog"], i


def test_connection_records(spark):
    rec = _by_line(SL.connection_records(SL.stored_syslog(raw_lines(spark, GOLDEN))))
    expect = {
        1: ("192.0.2.7", "root", "failure"),
        2: ("192.0.2.7", "", "failure"),
        3: ("192.0.2.7", "admin", "failure"),
        4: ("192.0.2.7", "root", "failure"),
        5: ("", "admin", "failure"),
        6: ("2001:db8::7", "deploy", "successful"),
        7: ("192.0.2.7", None, None),
        14: ("192.0.2.7", "root", "failure"),
    }
    got = {i: (rec[GOLDEN[i - 1]]["rhost"], rec[GOLDEN[i - 1]]["user"], rec[GOLDEN[i - 1]]["authentication"])
           for i in expect if GOLDEN[i - 1] in rec}
    assert got == expect
    assert len(rec) == len(expect)


def test_sudo_fields(spark):
    s = _by_line(SL.sudo_rows(raw_lines(spark, GOLDEN)))
    ok = s[GOLDEN[16]]
    assert (ok["user"], ok["tty"], ok["pwd"], ok["sudo_user"], ok["command"], ok["parsed"]) == (
        "deploy", "pts/0", "/srv", "root", "/bin/ls -l", True)
    bad = s[GOLDEN[17]]  # six spaces of padding: not parsed, kept
    assert bad["parsed"] is False and bad["user"] is None and bad["command"] is None
    assert GOLDEN[18] not in s and GOLDEN[19] not in s


def test_full_normalisation_matrix(spark):
    n = _by_line(SL.normalize(raw_lines(spark, GOLDEN)))

    def row(i):
        return n[GOLDEN[i - 1]]

    tag = ["_grokparsefailure"]
    assert row(1)["uid"] == 0 and row(1)["tty"] == "ssh" and row(1)["logname"] is None and row(1)["ruser"] is None
    assert row(1)["section"] == "auth-log" and row(1)["tags"] == []
    assert row(2)["user"] == "" and row(2)["port"] is None
    assert row(3)["tty"] == "" and row(3)["port"] == 4022
    assert row(5)["rhost"] == "" and row(5)["user"] == "admin"
    assert row(7)["connection"] == "closed" and row(7)["section"] is None
    assert row(8)["type"] == "throwaway" and row(9)["type"] == "throwaway"
    assert row(9)["tags"] == tag and row(10)["tags"] == tag and row(10)["type"] == "syslog"
    assert row(10)["section"] == "auth-log" and row(10)["user"] == ""
    assert row(11)["tags"] == tag and row(11)["user"] is None
    assert row(12)["tags"] == tag and row(12)["rhost"] is None
    assert row(13)["tags"] == [] and row(13)["pid"] == 101
    assert row(15)["tags"] == tag and row(15)["authentication"] == "failure" and row(15)["user"] is None
    assert row(16)["tags"] == tag
    assert row(17)["command"] == "/bin/ls -l" and row(17)["tags"] == []
    assert row(18)["tags"] == tag
    assert row(19)["type"] == "throwaway" and row(19)["tags"] == tag
    assert row(20)["type"] == "throwaway" and row(20)["tags"] == []
    assert row(21)["tags"] == [] and row(21)["program"] == "systemd"
    assert row(22)["tags"] == tag and row(23)["tags"] == tag


def test_noise_sink_markers(spark):
    rows = {r["message"]: r["marker"] for r in SL.noise_rows(raw_lines(spark, GOLDEN)).collect()}
    assert rows == {GOLDEN[7]: "more authentication failures", GOLDEN[8]: "check pass:",
                    GOLDEN[18]: "session", GOLDEN[19]: "session"}


def test_quarantine_reasons(spark):
    q = SL.quarantine(raw_lines(spark, ["not a syslog line", "", " \t ", None, GOLDEN[0]]))
    got = sorted((r["reason"], r["bytes"]) for r in q.collect())
    assert got == [("blank", 0), ("blank", 3), ("no_header", 17), ("null", None)]


def test_priority_routes(spark):
    lines = ["<0>Jan  1 00:00:01 h kernel: x", "<34>Jan  1 00:00:01 h sshd: x", "<59>Jan  1 00:00:01 h news: x",
             "junk"]
    got = {}
    for r in SL.route_by_priority(raw_lines(spark, lines)).collect():
        got.setdefault(r["message"][:4], set()).add(r["log"])
    assert got["<0>J"] == {"syslog", "kern", "emerg", "forward"}
    assert got["<34>"] == {"auth", "forward"}
    assert got["<59>"] == {"syslog", "news.err", "news.notice", "console", "forward"}
    assert got["junk"] == {"forward"}


def test_parsing_adds_no_shuffle(spark):
    plan = SL.ingest_rows(raw_lines(spark, GOLDEN))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_header_regex_runs_once_per_row(spark):
    df = SL.stored_syslog(raw_lines(spark, GOLDEN)).filter(F.col("program") == "sshd")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") == 1
