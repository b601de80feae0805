"""Reading release files and tables; writing raw and mart tables."""
