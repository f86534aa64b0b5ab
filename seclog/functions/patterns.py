"""Log patterns, guards and markers that define which lines parse and which are noise.

The values here decide the results and must stay exactly as they are: runs of
spaces matter, guards are case-sensitive substring tests, and the patterns are
unanchored (the first match wins). They are written in Java regex syntax and
avoid look-around so that other engines can share them.
"""

# Grok-style building blocks: integer, user name, IPv4 octet, loose IPv6, RFC 3164 time stamp.
INT = r"[+-]?[0-9]+"
NAME = r"[a-zA-Z0-9._-]+"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
IPV4 = OCTET + r"(?:\." + OCTET + r"){3}\b"
IPV6 = r"[0-9A-Fa-f]{0,4}:[0-9A-Fa-f.]*:[0-9A-Fa-f:.]*"
IP = "(?:" + IPV4 + "|" + IPV6 + ")"
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
STAMP = "(?:" + "|".join(MONTHS) + r") +[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Syslog header: priority, date, host, program; the rest of the line follows.
HEADER = "(" + INT + ")>(" + STAMP + r") (\w+) (\w+)(.*)"
# The same header without the trailing rest group: its match is the header text itself.
HEADER_PREFIX = "(" + INT + ")>(" + STAMP + r") (\w+) (\w+)"
# A header whose host name also allows '-' and '.', which HEADER rejects.
LOOSE_HEADER = "(" + INT + ")>(" + STAMP + r") ([\w.-]+) (\w+)"

# sshd envelope: optional pid, then the body after the first ']: '.
SSHD_ENVELOPE = "(" + INT + r")?\]: (.*)"
ENVELOPE_MARK = "]: "

# sshd bodies, one pattern per branch.
PAM_AUTH = (r"\b(\w+); logname=(.*) uid=(" + INT + ") euid=(" + INT + r") tty=(\w+) ruser=(.*) rhost=("
            + IP + ")")
PAM_AUTH_USER = PAM_AUTH + "  user=(" + NAME + ")"
FAILED_INVALID_USER = "Failed password for invalid user (" + NAME + ") from (" + IP + ") port (" + INT + ")"
FAILED_PASSWORD = "Failed password for (" + NAME + ") from (" + IP + ") port (" + INT + ") ssh2"
INVALID_USER = ": invalid user (" + NAME + ")"
ACCEPTED_PASSWORD = "Accepted password for (" + NAME + ") from (" + IP + ") port (" + INT + ") ssh2"
CONNECTION_CLOSED = "Connection (.*) by (" + IP + ") port (" + INT + ") "

# sudo command line: exactly three spaces after the colon (so only six-character names parse).
SUDO_COMMAND = ":   (" + NAME + ") : TTY=(.*) ; PWD=(.*) ; USER=(" + NAME + ") ; COMMAND=(.*)"

# A refused sudo attempt (any padding): user, refusal text, then the usual fields.
SUDO_REFUSAL = r"^: +(\S+) : ([^;]*?) ; TTY=(.*) ; PWD=(.*) ; USER=(\S+) ; COMMAND=(.*)$"

# Branch guards in file order; the first guard the body contains picks the branch.
GUARD_PAM = "pam_unix(sshd:auth):"
GUARD_PAM_USER = " user="
GUARD_FAILED = "Failed password"
GUARD_FAILED_INVALID = "for invalid user"
GUARD_INVALID_USER = "input_userauth_request: invalid user"
GUARD_ACCEPTED = "Accepted password for "
GUARD_CLOSED = "Connection closed by"

# Noise markers: sshd bodies with these are thrown away, as are sudo lines with 'session'.
SSHD_NOISE_MARKERS = ("more authentication failures", "check pass:")
SUDO_NOISE_MARKERS = ("session",)

PARSE_FAILURE_TAG = "_grokparsefailure"

# Windows device-driver (DriverFrameworks-UserMode) event ids that signal a USB device.
USB_EVENT_IDS = (2003, 2004, 2006, 2010, 2100, 2101, 2105, 2106)
# Device path inside a driver event message, e.g. USB\VID_1234&PID_ABCD\SERIAL.
USB_DEVICE = r"USB\\VID_[0-9A-Fa-f]{4}&PID_[0-9A-Fa-f]{4}\\[^ .]+"

# Windows failed logon (event 4625): the account that failed and the remote address.
FAILED_LOGON_EVENT_ID = 4625
FAILED_LOGON_ACCOUNT = r"Account For Which Logon Failed:\s+(?:Security ID:[^\n]*\s+)?Account Name:\s+(\S+)"
FAILED_LOGON_SOURCE = r"Source Network Address:\s+(\S+)"

# Shipped Windows channels; Application events only within the recent retention window.
ALWAYS_SHIPPED_CHANNELS = (
    "Security", "System", "Microsoft-Windows-DriverFrameworks-UserMode/Operational",
)
RECENT_ONLY_CHANNEL = "Application"
RECENT_ONLY_HOURS = 72

# Alert texts (the SSH one ends with a space).
SSH_MESSAGE_PREFIX = "Failed SSH connections in last 10 min: "
USB_MESSAGE = "Newly discovered USB device."
DOWN_MESSAGE = "Host is unreachable."
UNCHECKED_MESSAGE = "Service is no longer checked."
