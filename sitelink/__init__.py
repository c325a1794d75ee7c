"""Link audits and regulatory documents to a master list of sites, and report compliance."""

__version__ = "0.1.0"
