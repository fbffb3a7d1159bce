"""The numpy arithmetic that tasks run on one shard of rows; ``plans.shards`` distributes it."""
