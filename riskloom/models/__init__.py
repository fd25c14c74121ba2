"""Models trained and scored with Spark. Each trains on an earlier period and scores a later one."""
