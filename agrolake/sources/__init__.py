"""Table schemas and readers, zone folders, service requests and enrichment."""
