"""Feed and dataset readers, and table storage that lets interrupted jobs be rerun safely."""
