"""Grouping and join keys shared across operators."""

SERVER_DAY_KEY = ["period", "servername"]
CLUSTER_DAY_KEY = ["period", "clustername"]
SITE_DAY_KEY = ["period", "datacenter"]
SITE_TYPE_DAY_KEY = ["period", "datacenter", "type"]
MACHINE_DAY_KEY = ["period", "host"]
CONSOLE_DAY_KEY = ["period", "hostname"]
