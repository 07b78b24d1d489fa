"""Named queries ``(spark, folder) -> DataFrame`` and their reference SQL."""
