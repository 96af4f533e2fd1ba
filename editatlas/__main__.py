from editatlas.cli import main

raise SystemExit(main())
