"""Layer builds: bronze landing, silver cleaning, gold star schema, key checks and audits."""
