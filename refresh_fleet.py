"""Entry point for spark-submit; see drivescope.plans.fleet_refresh."""

from drivescope.plans.fleet_refresh import main

if __name__ == "__main__":
    main()
