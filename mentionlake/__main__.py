from mentionlake.cli import main

raise SystemExit(main())
