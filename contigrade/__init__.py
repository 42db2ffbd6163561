"""Quality control of genome assemblies and their annotations at scale with PySpark."""

__version__ = "0.1.0"
