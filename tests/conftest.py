import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from fixtures import odd_dir, sf0001, sf001, sf01, spark

__all__ = ["odd_dir", "sf0001", "sf001", "sf01", "spark"]
