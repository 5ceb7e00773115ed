"""Storage plans: catalog tables, layer writes, refresh jobs and snapshot stores."""
