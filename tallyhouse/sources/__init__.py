"""CRM and ERP feeds and their source formats: Parquet tables, CSV files and landed records."""
