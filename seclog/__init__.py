"""seclog: security-log analytics on Spark DataFrames and Structured Streaming.

Raw syslog datagrams, Windows events and service availability checks are turned
into typed tables, cleaned of noise, routed, and scanned by detection rules
(SSH connection bursts, USB device activity, service outages). Every job is a
plain ``DataFrame -> DataFrame`` function so that Catalyst plans the whole
computation; writers and streaming jobs live beside them.
"""

__version__ = "0.1.0"
