"""Writers: partitioned Parquet, versioned snapshot tables, warehouse loads over JDBC or Parquet."""
