"""Column expressions: IPv4 and CIDR parsing and containment tests."""
