"""Company news pipelines built on XML articles, stored API responses and an alias dictionary."""
