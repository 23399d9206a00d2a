"""DataFrame operations that Spark lacks, or whose naive implementation suffers from data skew."""
